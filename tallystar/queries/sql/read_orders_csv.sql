SELECT typed.* EXCLUDE (record_id)
       REPLACE (cell['sales'] AS sales, cell['quantity'] AS quantity,
                cell['discount'] AS discount, cell['profit'] AS profit)
FROM {{delivered_orders}} AS typed JOIN {{delivered_records}} AS records USING (record_id)
WHERE lacking = 0
