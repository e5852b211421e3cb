WITH records AS (
    SELECT * FROM {{delivered_records}} WHERE file_name = 'customers.csv'
), accepted AS (
    SELECT drop_date FROM {{delivered_files}}
    WHERE file_name = 'customers.csv' AND lacking = 0
      AND drop_date NOT IN (SELECT drop_date FROM records WHERE invalid)
), in_force AS (
    SELECT visit.drop_date AS after_drop, max(accepted.drop_date) AS drop_date
    FROM drop_files AS visit JOIN accepted ON accepted.drop_date <= visit.drop_date
    GROUP BY visit.drop_date
)
SELECT after_drop, cell['customer_id'] AS customer_id, cell['customer_name'] AS customer_name,
       cell['segment'] AS segment, drop_date + INTERVAL 2 HOUR AS _loaded_at
FROM in_force JOIN records USING (drop_date)
