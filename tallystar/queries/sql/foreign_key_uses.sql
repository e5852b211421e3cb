-- Five rows per fact: each foreign key, and whether its dimension has it.
SELECT sale_key,
       unnest(['order_date_key', 'ship_date_key', 'customer_key', 'product_key', 'geo_key'])
           AS key_column,
       unnest([order_date_key, ship_date_key, customer_key, product_key, geo_key]) AS used,
       unnest([has_date, ship_date IS NOT NULL, has_customer, has_product, has_place]) IS TRUE
           AS found
FROM {{linked_facts}}
