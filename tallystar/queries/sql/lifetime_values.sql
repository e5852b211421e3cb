-- The customer mart of a table `facts` that the including statement defines.
SELECT customer_id, customer_name, segment, count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_units, sum(sales) AS lifetime_revenue,
       sum(profit) AS lifetime_profit, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       date_diff('day', first_order_date, last_order_date)::INTEGER AS customer_tenure_days
FROM facts
WHERE has_date AND current_customer
GROUP BY customer_id, customer_name, segment
