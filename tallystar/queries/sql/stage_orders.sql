SELECT * EXCLUDE (record_id, drop_date),
       drop_date + INTERVAL 2 HOUR AS _loaded_at, 'orders.csv' AS _source_file
FROM {{delivered_orders}}
WHERE drop_date NOT IN (
    SELECT drop_date FROM {{delivered_records}}
    WHERE file_name = 'orders.csv' AND (lacking > 0 OR invalid)
)
