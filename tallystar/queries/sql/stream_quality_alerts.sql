SELECT sale_key, 'null_keys' AS check_name, order_id, _loaded_at
FROM fact_sales WHERE list_count([order_date_key, customer_key, product_key]) < 3
UNION ALL
SELECT sale_key, 'negative_sales', order_id, _loaded_at FROM fact_sales WHERE sales < 0
UNION ALL
SELECT sale_key, 'orphan_key', order_id, _loaded_at FROM fact_sales
WHERE sale_key IN (SELECT sale_key FROM {{foreign_key_uses}} WHERE used IS NOT NULL AND NOT found)
