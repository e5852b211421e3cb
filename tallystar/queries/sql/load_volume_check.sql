WITH loads AS (
    SELECT _loaded_at::DATE AS load_date, count(*) AS fact_rows,
           coalesce(sum(sales), 0) AS total_revenue
    FROM fact_sales
    GROUP BY ALL
)
SELECT now.*, earlier.fact_rows AS previous_rows,
       (sign(now.fact_rows - previous_rows)
        * ((20000 * abs(now.fact_rows - previous_rows) + previous_rows) // (2 * previous_rows))
       )::DECIMAL(30,0) * 0.01 AS change_pct,
       (now.fact_rows = previous_rows AND now.total_revenue = earlier.total_revenue) IS TRUE
           AS same_as_previous
FROM loads AS now ASOF LEFT JOIN loads AS earlier ON now.load_date > earlier.load_date
