-- Each customer of the drops that have no fault: the first drop and the last attributes.
SELECT id AS customer_id, min(drop_date) AS customer_since,
       last(cell['customer_name'] ORDER BY drop_date) AS customer_name,
       last(cell['segment'] ORDER BY drop_date) AS segment
FROM {{delivered_records}}
WHERE file_name = 'customers.csv'
  AND drop_date IN (SELECT drop_date FROM {{validate_drops}} WHERE sound)
GROUP BY id
