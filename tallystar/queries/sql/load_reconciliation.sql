WITH lines AS (
    SELECT *, count(DISTINCT matches) OVER (PARTITION BY _loaded_at, order_id) = 2 AS torn
    FROM {{keyed_lines}}
)
SELECT _loaded_at, count(*) AS staged_rows, count(*) FILTER (matches) AS matched_rows,
       count(*) FILTER (NOT matches) AS rejected_rows,
       coalesce(sum(sales), 0) AS staged_sales,
       coalesce(sum(sales) FILTER (matches), 0) AS matched_sales,
       coalesce(sum(sales) FILTER (NOT matches), 0) AS rejected_sales,
       count(DISTINCT order_id) FILTER (torn) AS split_orders
FROM lines
GROUP BY _loaded_at
