WITH expected AS (
    SELECT drop_date, unnest(['orders.csv', 'customers.csv']) AS file_name
    FROM (SELECT DISTINCT drop_date FROM drop_files)
)
SELECT drop_date, file_name, file_id IS NOT NULL AS present,
       CASE WHEN file_id IS NULL THEN NULL
            WHEN header_text IS NULL THEN -1
            ELSE coalesce(sum(len(string_split(record_text, chr(10)))), 0)
       END::BIGINT AS physical_rows,
       if(file_id IS NULL, NULL, count(*) FILTER (record_text <> '')) AS parsed_rows
FROM expected
LEFT JOIN drop_files USING (drop_date, file_name)
LEFT JOIN drop_records USING (file_id)
GROUP BY drop_date, file_name, file_id, header_text
