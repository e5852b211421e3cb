SELECT coalesce(COLUMNS('^(order_|customer_|ship_|product_|category|sub_category)'), ''),
       sales, quantity, discount, profit,
       coalesce(COLUMNS('^(city|state|country|region)'), '')
FROM staging_orders
