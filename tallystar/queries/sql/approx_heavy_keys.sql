SELECT column_name, key_value, count(*) AS approx_rows,
       (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS total_rows
FROM staging_orders UNPIVOT (key_value FOR column_name IN (customer_id, product_id, city))
GROUP BY column_name, key_value
QUALIFY 100 * approx_rows >= total_rows
