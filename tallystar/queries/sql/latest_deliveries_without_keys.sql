-- The given and the staged facts that belong to the latest delivery of their order.
WITH delivered AS (
    SELECT * EXCLUDE (sale_key) FROM fact_sales
    UNION ALL
    SELECT * FROM {{stream_fact_load}}
)
SELECT * FROM delivered
QUALIFY coalesce(order_id, '') = ''
     OR _loaded_at = max(_loaded_at) OVER (PARTITION BY order_id, customer_key)
