-- One row per non-blank record and needed column, with what is wrong with the cell.
WITH records AS (
    SELECT *, regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw_cells
    FROM drop_records JOIN {{delivered_files}} USING (file_id)
    WHERE record_text <> ''
), cells AS (
    SELECT record_id, drop_date, file_name, lacking, column_name, kind, max_length,
           raw_cells[list_position(string_split(header_text, ','), column_name)] AS raw,
           if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS cell_text
    FROM records JOIN {{feed_columns}} USING (file_name)
)
SELECT record_id, column_name, drop_date, file_name, cell_text,
       CASE WHEN kind = 'text' THEN if(length(cell_text) > max_length, 'too_long', NULL)
            WHEN cell_text IS NULL THEN 'missing'
            WHEN kind = 'integer' AND NOT regexp_full_match(cell_text, ' *[-+]?\d+ *')
              OR NOT regexp_full_match(cell_text, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
                THEN 'not_a_number'
            WHEN kind = 'integer' AND try_cast(cell_text AS INTEGER) IS NULL
              OR kind = 'amount' AND abs(try_cast(cell_text AS DOUBLE)) >= 9999999999.995
              OR kind = 'fraction' AND abs(try_cast(cell_text AS DOUBLE)) >= 999.995
                THEN 'out_of_range'
       END AS problem,
       lacking
FROM cells
