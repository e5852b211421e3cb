WITH by_cells AS (
    SELECT *, CASE WHEN lacking > 0 THEN 'bad_file'
                   WHEN invalid THEN 'invalid_cell'
                   WHEN unreadable THEN 'unreadable_date' END AS early
    FROM {{delivered_records}}
), by_keys AS (
    SELECT *, count(DISTINCT attributes) OVER (PARTITION BY drop_date, file_name, id, early) AS n,
           coalesce(early, if(id IS NULL OR n > 1, 'bad_key', NULL)) AS fault
    FROM by_cells
), customers AS (
    SELECT id AS customer_id, min(drop_date) AS since
    FROM by_keys WHERE file_name = 'customers.csv' AND fault IS NULL
    GROUP BY id
), outcomes AS (
    SELECT drop_date, file_name, sales,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN file_name = 'customers.csv' THEN 'loaded'
                WHEN since <= drop_date AND (city || state || country) IS NOT NULL THEN 'loaded'
                ELSE 'unmatched' END AS outcome
    FROM by_keys
    LEFT JOIN {{delivered_orders}} AS lines USING (record_id, drop_date)
    LEFT JOIN customers USING (customer_id)
)
SELECT drop_date, file_name, outcome, count(*) AS record_count,
       sum(sales) FILTER (outcome = 'loaded') AS loaded_sales
FROM outcomes
GROUP BY ALL
