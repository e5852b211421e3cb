WITH ids AS (
    SELECT drop_date, file_name,
           count(*) FILTER (invalid) AS invalid, count(*) FILTER (unreadable) AS unreadable,
           id IS NULL OR count(DISTINCT attributes) > 1 AS bad
    FROM {{delivered_records}}
    WHERE lacking = 0
    GROUP BY drop_date, file_name, id
), drops AS (
    SELECT drop_date, (2 - count(*))::INTEGER AS missing_files,
           sum(lacking)::INTEGER AS missing_columns
    FROM {{delivered_files}}
    GROUP BY drop_date
), counts AS (
    SELECT drop_date, missing_files, missing_columns,
           coalesce(sum(invalid), 0)::BIGINT AS invalid_records,
           coalesce(sum(unreadable), 0)::BIGINT AS bad_date_records,
           count(*) FILTER (bad AND file_name = 'customers.csv') AS bad_customer_ids,
           count(*) FILTER (bad AND file_name = 'orders.csv') AS bad_product_ids
    FROM drops LEFT JOIN ids USING (drop_date)
    GROUP BY ALL
)
SELECT *, missing_files + missing_columns + invalid_records + bad_date_records
          + bad_customer_ids + bad_product_ids = 0 AS sound
FROM counts
