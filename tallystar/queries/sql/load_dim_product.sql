WITH latest AS (
    SELECT DISTINCT ON (product_id) *, min(_loaded_at) OVER (PARTITION BY product_id) AS since
    FROM staging_orders
    WHERE _loaded_at NOT IN (
        SELECT _loaded_at FROM {{business_key_conflicts}} WHERE entity = 'product'
    )
    ORDER BY product_id, _loaded_at DESC
)
SELECT * FROM dim_product ANTI JOIN latest USING (product_id)
UNION ALL
SELECT product_key, product_id, latest.product_name, latest.category, latest.sub_category,
       valid_from, valid_to, is_current
FROM dim_product JOIN latest USING (product_id)
UNION ALL
SELECT (SELECT greatest(max(product_key), 0) FROM dim_product)
           + row_number() OVER (ORDER BY since, product_id),
       product_id, product_name, category, sub_category, since, NULL, true
FROM latest ANTI JOIN dim_product USING (product_id)
