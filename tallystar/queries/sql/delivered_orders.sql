-- The order records in the types of the staging table.
SELECT record_id, drop_date,
       cell['order_id'] AS order_id, cell['customer_id'] AS customer_id,
       cell['order_date'] AS order_date, cell['ship_date'] AS ship_date,
       cell['ship_mode'] AS ship_mode, cell['product_id'] AS product_id,
       cell['product_name'] AS product_name, cell['category'] AS category,
       cell['sub_category'] AS sub_category,
       try_cast(round(try_cast(cell['sales'] AS DECIMAL(38,20)), 2) AS DECIMAL(12,2)) AS sales,
       try_cast(cell['quantity'] AS INTEGER) AS quantity,
       try_cast(round(try_cast(cell['discount'] AS DECIMAL(38,20)), 2) AS DECIMAL(5,2)) AS discount,
       try_cast(round(try_cast(cell['profit'] AS DECIMAL(38,20)), 2) AS DECIMAL(12,2)) AS profit,
       cell['city'] AS city, cell['state'] AS state, cell['country'] AS country,
       cell['region'] AS region
FROM {{delivered_records}}
WHERE file_name = 'orders.csv'
