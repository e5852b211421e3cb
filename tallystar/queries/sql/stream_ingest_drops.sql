SELECT load_date, product_id, product_name, category, count(*) AS fact_rows,
       sum(quantity)::BIGINT AS units_sold, sum(sales) AS total_revenue
FROM {{daily_load}}
GROUP BY ALL
