WITH spans AS (
    SELECT min(try_cast(order_date AS DATE)) AS first_day,
           max(try_cast(ship_date AS DATE)) AS last_day
    FROM {{sound_orders}}
    GROUP BY drop_date
), totals AS (
    SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
           monthname(order_date) AS month_name, category, region,
           count(DISTINCT order_id) AS orders_count, sum(quantity) AS units, sum(sales) AS revenue,
           sum(profit) AS profit, sum(discount) AS discounts, count(discount) AS discounted
    FROM {{daily_load}} AS facts
    SEMI JOIN spans ON order_date BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT * FROM {{rounded_measures}}
