SELECT sale_key, order_id, year, month, order_date, ship_date, customer_id, customer_name, segment,
       product_id, product_name, category, sub_category, city, state, country, region, ship_mode,
       quantity, sales, discount, profit
FROM {{linked_facts}}
