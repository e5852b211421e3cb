WITH levels AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS depth
    FROM {{linked_facts}}
    WHERE has_date AND has_product AND has_place
)
SELECT depth, if(depth >= 1, year, NULL) AS year, if(depth >= 2, quarter, NULL) AS quarter,
       if(depth >= 3, category, NULL) AS category, if(depth >= 4, region, NULL) AS region,
       count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_key) AS customer_count,
       sum(quantity)::BIGINT AS units_sold, sum(sales) AS total_revenue, sum(profit) AS total_profit
FROM levels
GROUP BY ALL
