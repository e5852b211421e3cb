SELECT DISTINCT * EXCLUDE (_loaded_at, _source_file) FROM staging_orders
