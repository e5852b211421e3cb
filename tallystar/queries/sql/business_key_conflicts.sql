WITH mentions AS (
    SELECT 'customer' AS entity, _loaded_at, customer_id AS business_id,
           [customer_name, segment] AS attributes
    FROM staging_customers
    UNION ALL
    SELECT 'product', _loaded_at, product_id, [product_name, category, sub_category]
    FROM staging_orders
)
SELECT entity, _loaded_at, business_id, if(business_id IS NULL, 'null_id', 'conflict') AS problem,
       count(*) AS row_count, count(DISTINCT attributes) AS variant_count
FROM mentions
GROUP BY entity, _loaded_at, business_id
HAVING business_id IS NULL OR variant_count > 1
