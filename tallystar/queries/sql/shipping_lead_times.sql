WITH lines AS (
    SELECT ship_mode, region, (ship_date - order_date)::INTEGER AS days
    FROM {{linked_facts}}
    WHERE has_date AND has_place
), grouped AS (
    SELECT ship_mode, region, count(*) AS line_count, count(*) - count(days) AS unshipped_lines,
           count(*) FILTER (days < 0) AS negative_lines,
           list(days ORDER BY days) FILTER (days >= 0) AS sorted
    FROM lines
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted),
       ((200 * list_sum(sorted) + len(sorted)) // (2 * len(sorted)))::DECIMAL(30,0) * 0.01
           AS avg_days,
       sorted[(50 * len(sorted) + 99) // 100] AS median_days,
       sorted[(95 * len(sorted) + 99) // 100] AS p95_days,
       sorted[-1] AS max_days
FROM grouped
