-- Each file with the number of needed columns that its header lacks.
SELECT file_id, drop_date, file_name, header_text,
       count(*) FILTER (NOT list_contains(string_split(header_text, ','), column_name)) AS lacking
FROM drop_files JOIN {{feed_columns}} USING (file_name)
GROUP BY ALL
