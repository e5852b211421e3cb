SELECT (SELECT coalesce(max(sale_key), 0) FROM fact_sales) + row_number() OVER (
           ORDER BY _loaded_at, order_id NULLS LAST, product_id NULLS LAST
       ) AS sale_key,
       _loaded_at, order_id, product_id
FROM staging_orders
