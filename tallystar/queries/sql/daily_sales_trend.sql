WITH grid AS (
    SELECT full_date, is_weekend,
           unnest((SELECT list(DISTINCT region) FROM dim_geography)) AS region
    FROM dim_date
), reach AS (
    SELECT region, customer_key, sales, order_date, unnest(range(28))::INTEGER AS age
    FROM {{linked_facts}}
    WHERE has_date AND has_place
)
SELECT full_date, grid.region, is_weekend,
       coalesce(sum(sales) FILTER (age = 0), 0) AS revenue,
       coalesce(sum(sales) FILTER (age < 7), 0) AS revenue_7d,
       count(DISTINCT customer_key) AS customers_28d
FROM grid
LEFT JOIN reach ON order_date + age = full_date AND reach.region IS NOT DISTINCT FROM grid.region
GROUP BY ALL
