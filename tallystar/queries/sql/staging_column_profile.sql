-- The row of weight 0 keeps every column in the result when the table is empty.
WITH weighted AS (
    SELECT *, 1 AS weight FROM staging_orders UNION ALL BY NAME SELECT 0 AS weight
), counts AS (
    SELECT column_name, content, sum(weight)::BIGINT AS n
    FROM weighted UNPIVOT INCLUDE NULLS (content FOR column_name IN (
        order_id, customer_id, order_date, ship_date, ship_mode, product_id, product_name,
        category, sub_category, city, state, country, region
    ))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(max(n) FILTER (content IS NULL), 0) AS null_rows,
       coalesce(max(n) FILTER (content = ''), 0) AS empty_rows,
       count(content) AS distinct_values, max(length(content))::INTEGER AS max_length,
       first(content ORDER BY n DESC, content) FILTER (content IS NOT NULL) AS top_value,
       max(n) FILTER (content IS NOT NULL) AS top_rows
FROM counts
GROUP BY column_name
