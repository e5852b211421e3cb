WITH states AS (
    SELECT product_id, [product_name, category, sub_category] AS state, NULL AS since
    FROM dim_product WHERE is_current
    UNION ALL
    SELECT product_id, min([product_name, category, sub_category]), _loaded_at
    FROM staging_orders WHERE product_id IS NOT NULL
    GROUP BY product_id, _loaded_at
    HAVING count(DISTINCT [product_name, category, sub_category]) = 1
), versions AS (
    SELECT * FROM states
    QUALIFY since IS NOT NULL AND state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY product_id ORDER BY since NULLS FIRST
    )
), closings AS (
    SELECT product_id, true AS is_current, min(since) AS closed FROM versions GROUP BY product_id
)
SELECT product_key, product_id, product_name, category, sub_category, valid_from,
       coalesce(closed, valid_to) AS valid_to, is_current AND closed IS NULL AS is_current
FROM dim_product LEFT JOIN closings USING (product_id, is_current)
UNION ALL
SELECT (SELECT greatest(max(product_key), 0) FROM dim_product)
           + row_number() OVER (ORDER BY since, product_id),
       product_id, state[1], state[2], state[3], since,
       lead(since) OVER timeline, lead(since) OVER timeline IS NULL
FROM versions
WINDOW timeline AS (PARTITION BY product_id ORDER BY since)
