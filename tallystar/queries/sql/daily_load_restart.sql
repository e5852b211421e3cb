SELECT load_date, customer_id, facts.segment, customer_since, count(*) AS fact_rows,
       count(DISTINCT order_id) AS orders_count, count(DISTINCT product_id) AS product_count,
       sum(sales) AS total_revenue
FROM {{daily_load}} AS facts JOIN {{sound_customers}} AS customers USING (customer_id)
GROUP BY ALL
