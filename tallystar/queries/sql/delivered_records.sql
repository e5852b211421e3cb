-- One row per non-blank record: its cells by name, its business id and what is wrong with it.
WITH records AS (
    SELECT record_id, drop_date, file_name, lacking,
           map(list(column_name), list(cell_text)) AS cell,
           count(problem) > 0 AS invalid,
           bool_or(column_name IN ('order_date', 'ship_date') AND cell_text IS NOT NULL
                   AND (regexp_full_match(cell_text, '\d{4}-\d\d?-\d\d?')
                        AND year(try_cast(cell_text AS DATE)) > 0) IS NOT TRUE) AS unreadable
    FROM {{delivered_cells}}
    GROUP BY ALL
)
SELECT *,
       if(file_name = 'orders.csv', cell['product_id'], cell['customer_id']) AS id,
       [cell['customer_name'], cell['segment'],
        cell['product_name'], cell['category'], cell['sub_category']] AS attributes
FROM records
