WITH lines AS {{dated_lines}},
texts AS (
    SELECT 'order_date' AS column_name, order_date AS date_text, ordered_on AS day FROM lines
    UNION ALL
    SELECT 'ship_date', ship_date, shipped_on FROM lines
)
SELECT column_name, date_text, strftime(day, '%Y%m%d')::BIGINT AS date_key, count(*) AS row_count
FROM texts
GROUP BY ALL
