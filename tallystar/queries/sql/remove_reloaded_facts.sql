SELECT * FROM fact_sales
QUALIFY order_id IS NULL OR _loaded_at = min(_loaded_at) OVER (
    PARTITION BY order_id, order_date_key, ship_date_key, customer_key, product_key, geo_key,
                 ship_mode, quantity, sales, discount, profit
)
