WITH keyed(table_name, id, business_key, counts, lacks_key, too_long) AS (
    SELECT 'dim_date', date_key, [full_date::VARCHAR], full_date IS NOT NULL, full_date IS NULL,
           greatest(length(month_name), length(day_name)) > 20
    FROM dim_date
    UNION ALL
    SELECT 'dim_customer', customer_key, [customer_id], is_current AND customer_id IS NOT NULL,
           customer_id IS NULL,
           length(customer_name) > 150 OR greatest(length(customer_id), length(segment)) > 50
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', product_key, [product_id], is_current AND product_id IS NOT NULL,
           product_id IS NULL,
           greatest(length(product_id), length(category), length(sub_category)) > 50
    FROM dim_product
    UNION ALL
    SELECT 'dim_geography', geo_key, [city, state, country], (city || state || country) IS NOT NULL,
           false,
           length(region) > 50 OR greatest(length(city), length(state), length(country)) > 100
    FROM dim_geography
    UNION ALL
    SELECT 'fact_sales', sale_key, NULL, false, false,
           greatest(length(order_id), length(ship_mode)) > 50
    FROM fact_sales
), judged AS (
    SELECT table_name,
           id IS NULL OR lacks_key AS not_null,
           too_long AS text_length,
           count(id) OVER (PARTITION BY table_name, id) > 1 AS primary_key,
           counts AND count(*) OVER (PARTITION BY table_name, counts, business_key) > 1
               AS business_key
    FROM keyed
), checks AS (
    SELECT table_name,
           unnest(['not_null', 'text_length', 'primary_key', 'business_key']) AS constraint_name
    FROM unnest(['dim_date', 'dim_customer', 'dim_product', 'dim_geography', 'fact_sales'])
        AS tables(table_name)
    EXCEPT SELECT 'fact_sales', 'business_key'
)
SELECT table_name, constraint_name, count(*) FILTER (violates) AS violating_rows,
       violating_rows = 0 AS passed
FROM checks
LEFT JOIN (UNPIVOT judged ON COLUMNS(* EXCLUDE table_name) INTO NAME constraint_name VALUE violates)
    USING (table_name, constraint_name)
GROUP BY table_name, constraint_name
