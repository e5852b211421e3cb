WITH lines AS (
    SELECT *, _loaded_at::DATE > ordered_on + 45 AS late
    FROM {{dated_lines}}
    WHERE ordered_on IS NOT NULL
)
SELECT date_trunc('week', ordered_on)::DATE AS week_start, region,
       count(*) FILTER (NOT late) AS line_count,
       coalesce(sum(sales) FILTER (NOT late), 0) AS revenue,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(sales) FILTER (late), 0) AS late_revenue
FROM lines
GROUP BY ALL
