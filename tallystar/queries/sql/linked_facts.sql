-- Every fact with the attributes of its dimension rows, and a flag for each one that exists.
SELECT *, _loaded_at::DATE AS load_date
FROM fact_sales
LEFT JOIN (SELECT date_key AS order_date_key, full_date AS order_date, year, quarter, month,
                  month_name, true AS has_date
           FROM dim_date) USING (order_date_key)
LEFT JOIN (SELECT date_key AS ship_date_key, full_date AS ship_date
           FROM dim_date) USING (ship_date_key)
LEFT JOIN (SELECT customer_key, customer_id, customer_name, segment, true AS has_customer,
                  is_current AS current_customer
           FROM dim_customer) USING (customer_key)
LEFT JOIN (SELECT product_key, product_id, product_name, category, sub_category,
                  true AS has_product, is_current AS current_product
           FROM dim_product) USING (product_key)
LEFT JOIN (SELECT *, true AS has_place FROM dim_geography) USING (geo_key)
