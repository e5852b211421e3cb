WITH columns(key_column) AS (
    VALUES ('order_date_key'), ('ship_date_key'), ('customer_key'), ('product_key'), ('geo_key')
)
SELECT key_column, count(sale_key) - count(used) AS null_rows, count(used) AS orphan_rows,
       count(DISTINCT used) AS orphan_keys, min(used) AS smallest_orphan, count(used) = 0 AS passed
FROM columns LEFT JOIN (SELECT * FROM {{foreign_key_uses}} WHERE NOT found) USING (key_column)
GROUP BY key_column
