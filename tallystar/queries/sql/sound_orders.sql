-- The order records of the drops that have no fault.
SELECT * FROM {{delivered_orders}}
WHERE drop_date IN (SELECT drop_date FROM {{validate_drops}} WHERE sound)
