SELECT 'staging' AS layer, 'orders' AS object_name, 'table' AS kind, count(*) AS row_count
FROM staging_orders
UNION ALL SELECT 'staging', 'customers', 'table', count(*) FROM staging_customers
UNION ALL SELECT 'dwh', 'dim_date', 'table', count(*) FROM dim_date
UNION ALL SELECT 'dwh', 'dim_customer', 'table', count(*) FROM dim_customer
UNION ALL SELECT 'dwh', 'dim_product', 'table', count(*) FROM dim_product
UNION ALL SELECT 'dwh', 'dim_geography', 'table', count(*) FROM dim_geography
UNION ALL SELECT 'dwh', 'fact_sales', 'table', count(*) FROM fact_sales
UNION ALL SELECT 'datamart', 'monthly_sales', 'view', count(*) FROM {{monthly_sales}}
UNION ALL SELECT 'datamart', 'customer_ltv', 'view', count(*) FROM {{customer_ltv}}
UNION ALL SELECT 'datamart', 'product_performance', 'view', count(*) FROM {{product_performance}}
