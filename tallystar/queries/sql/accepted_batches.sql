-- The batches that have no fault in either staging table.
(SELECT _loaded_at FROM staging_orders UNION SELECT _loaded_at FROM staging_customers)
EXCEPT SELECT _loaded_at FROM {{business_key_conflicts}}
EXCEPT SELECT _loaded_at FROM {{dated_lines}} WHERE unreadable
