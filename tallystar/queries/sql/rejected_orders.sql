SELECT _loaded_at, order_id, customer_id, product_id, city, state, country, sales,
       customer_key IS NULL AS no_customer, product_key IS NULL AS no_product,
       geo_key IS NULL AS no_place
FROM {{keyed_lines}}
WHERE NOT matches
