WITH deliveries AS (
    SELECT order_id, product_id, _loaded_at, sum(quantity)::BIGINT AS quantity, sum(sales) AS sales
    FROM staging_orders
    GROUP BY ALL
)
SELECT order_id, product_id, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
       last(quantity ORDER BY _loaded_at) AS quantity, last(sales ORDER BY _loaded_at) AS sales
FROM deliveries
GROUP BY order_id, product_id, if(order_id IS NULL OR product_id IS NULL, _loaded_at, NULL)
