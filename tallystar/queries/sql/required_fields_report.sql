WITH fields AS (
    SELECT _loaded_at,
           unnest(['order_id', 'customer_id', 'order_date', 'product_id', 'sales']) AS field_name,
           unnest([order_id, customer_id, order_date, product_id, sales::VARCHAR]) AS content
    FROM staging_orders
)
SELECT _loaded_at, field_name, count(*) AS total_rows, count(*) - count(content) AS null_rows,
       count(*) FILTER (regexp_full_match(content, ' *')) AS blank_rows,
       null_rows + blank_rows = 0 AS passed
FROM fields
GROUP BY _loaded_at, field_name
