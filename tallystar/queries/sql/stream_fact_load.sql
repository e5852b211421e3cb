SELECT order_id, order_date_key, ship_date_key, customer_key, product_key, geo_key, ship_mode,
       quantity, sales, discount, profit, _loaded_at
FROM {{keyed_lines}}
WHERE matches AND NOT unreadable
