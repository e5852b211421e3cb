SELECT 'null_keys' AS check_name, count(*) AS row_count, count(*) = 0 AS passed
FROM fact_sales WHERE list_count([order_date_key, customer_key, product_key]) < 3
UNION ALL
SELECT 'negative_sales', count(*), count(*) = 0 FROM fact_sales WHERE sales < 0
UNION ALL
SELECT 'not_empty', count(*), count(*) > 0 FROM fact_sales
