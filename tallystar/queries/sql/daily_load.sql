WITH lines AS {{sound_orders}},
products AS (
    SELECT DISTINCT ON (product_id) product_id, product_name, category, sub_category
    FROM lines ORDER BY product_id, drop_date DESC
), places AS (
    SELECT DISTINCT ON (city, state, country) city, state, country, region
    FROM lines ORDER BY city, state, country, drop_date, region NULLS LAST
)
SELECT drop_date AS load_date, order_id,
       try_cast(order_date AS DATE) AS order_date, try_cast(ship_date AS DATE) AS ship_date,
       customer_id, customer_name, segment,
       product_id, products.product_name, products.category, products.sub_category,
       city, state, country, places.region, ship_mode, quantity, sales, discount, profit
FROM lines
JOIN {{sound_customers}} AS customers USING (customer_id)
JOIN products USING (product_id)
JOIN places USING (city, state, country)
WHERE customer_since <= drop_date
