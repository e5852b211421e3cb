-- The fact table after all staged batches. New sale keys depend on the partitioning.
WITH lines AS {{keyed_lines}},
accepted AS (
    SELECT _loaded_at FROM lines GROUP BY _loaded_at HAVING NOT bool_or(matches AND unreadable)
)
SELECT * EXCLUDE (sale_key) FROM fact_sales
WHERE _loaded_at::DATE NOT IN (SELECT _loaded_at::DATE FROM accepted)
UNION ALL
SELECT order_id, order_date_key, ship_date_key, customer_key, product_key, geo_key, ship_mode,
       quantity, sales, discount, profit, _loaded_at
FROM lines
WHERE matches AND _loaded_at IN (SELECT max(_loaded_at) FROM accepted GROUP BY _loaded_at::DATE)
