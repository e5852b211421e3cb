WITH staged(entity, parts, sales) AS (
    SELECT 'customer', [customer_id], sales FROM staging_orders
    UNION ALL SELECT 'product', [product_id], sales FROM staging_orders
    UNION ALL SELECT 'place', [city, state, country], sales FROM staging_orders
), known(entity, parts) AS (
    SELECT 'customer', [customer_id] FROM dim_customer
    UNION SELECT 'product', [product_id] FROM dim_product
    UNION SELECT 'place', [city, state, country] FROM dim_geography
), missed AS (
    SELECT entity, parts, count(*) AS line_count, coalesce(sum(sales), 0) AS total_revenue
    FROM staged ANTI JOIN known USING (entity, parts)
    WHERE list_count(parts) = len(parts)
    GROUP BY entity, parts
)
SELECT missed.entity, array_to_string(missed.parts, ' | ') AS staged_value,
       min(array_to_string(known.parts, ' | ')) AS stored_value, count(*) AS stored_spellings,
       line_count, total_revenue
FROM missed JOIN known
    ON missed.entity = known.entity
   AND [lower(trim(p, ' ')) FOR p IN missed.parts] = [lower(trim(p, ' ')) FOR p IN known.parts]
GROUP BY missed.entity, missed.parts, line_count, total_revenue
