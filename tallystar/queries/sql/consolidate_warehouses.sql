WITH their_customers AS (
    SELECT * FROM branch_dim_customer
    WHERE customer_key IS NOT NULL AND length(customer_id) <= 50
      AND (length(customer_name) > 150 OR length(segment) > 50) IS NOT TRUE
), their_products AS (
    SELECT * FROM branch_dim_product
    WHERE product_key IS NOT NULL AND length(product_id) <= 50
      AND (length(category) > 50 OR length(sub_category) > 50) IS NOT TRUE
), their_places AS (
    SELECT * FROM branch_dim_geography
    WHERE geo_key IS NOT NULL AND length(city) <= 100 AND length(state) <= 100
      AND length(country) <= 100 AND (length(region) > 50) IS NOT TRUE
), customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_name, segment
    FROM (SELECT *, NULL::TIMESTAMP AS _loaded_at FROM dim_customer UNION ALL FROM their_customers)
    ORDER BY customer_id, _loaded_at DESC NULLS FIRST,
             customer_name DESC NULLS LAST, segment DESC NULLS LAST
), products AS (
    SELECT DISTINCT ON (product_id) product_id, category, sub_category
    FROM (SELECT *, NULL::TIMESTAMP AS _loaded_at FROM dim_product UNION ALL FROM their_products)
    ORDER BY product_id, _loaded_at DESC NULLS FIRST,
             product_name DESC NULLS LAST, category DESC NULLS LAST, sub_category DESC NULLS LAST
), places AS (
    SELECT DISTINCT ON (city, state, country) city, state, country, region
    FROM (SELECT *, NULL::TIMESTAMP AS _loaded_at FROM dim_geography UNION ALL FROM their_places)
    ORDER BY city, state, country, _loaded_at DESC NULLS FIRST,
             if(_loaded_at IS NULL, geo_key, 0), region DESC NULLS LAST
), customer_keys AS (
    SELECT customer_key, customer_id FROM their_customers GROUP BY customer_key, customer_id
    QUALIFY count(*) OVER (PARTITION BY customer_key) = 1
), product_keys AS (
    SELECT product_key, product_id FROM their_products GROUP BY product_key, product_id
    QUALIFY count(*) OVER (PARTITION BY product_key) = 1
), place_keys AS (
    SELECT geo_key, city, state, country FROM their_places GROUP BY geo_key, city, state, country
    QUALIFY count(*) OVER (PARTITION BY geo_key) = 1
)
SELECT order_id, order_date_key, sales, _loaded_at, customer_id, customer_name, segment,
       product_id, category, sub_category, city, state, country, region
FROM branch_fact_sales
JOIN customer_keys USING (customer_key) JOIN customers USING (customer_id)
JOIN product_keys USING (product_key) JOIN products USING (product_id)
JOIN place_keys USING (geo_key) JOIN places USING (city, state, country)
WHERE sale_key IS NOT NULL AND (length(order_id) > 50 OR length(ship_mode) > 50) IS NOT TRUE
