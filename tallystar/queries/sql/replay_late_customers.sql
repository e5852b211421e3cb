WITH arrivals AS (
    SELECT customer_id, min(_loaded_at) AS released_at FROM staging_customers GROUP BY customer_id
)
SELECT order_id, customer_id, product_id, sales, _loaded_at AS held_at, released_at,
       (released_at::DATE - _loaded_at::DATE)::INTEGER AS wait_days
FROM staging_orders ANTI JOIN dim_customer USING (customer_id)
LEFT JOIN arrivals USING (customer_id)
WHERE customer_id IS NOT NULL AND (released_at <= _loaded_at) IS NOT TRUE
