WITH months AS (
    SELECT category, region, year, month, coalesce(sum(sales), 0) AS revenue
    FROM {{linked_facts}}
    WHERE has_date AND has_product AND has_place
    GROUP BY ALL
), compared AS (
    SELECT now.*,
           sum(past.revenue) FILTER (past.year = now.year AND past.month <= now.month)
               AS ytd_revenue,
           max(past.revenue) FILTER (12 * (now.year - past.year) + now.month - past.month = 1)
               AS previous_month_revenue,
           max(past.revenue) FILTER (past.year = now.year - 1 AND past.month = now.month)
               AS previous_year_revenue
    FROM months AS now JOIN months AS past
      ON past.category IS NOT DISTINCT FROM now.category
     AND past.region IS NOT DISTINCT FROM now.region
    GROUP BY ALL
), cents AS (
    SELECT *, (revenue * 100)::HUGEINT AS r, (previous_month_revenue * 100)::HUGEINT AS m,
           (previous_year_revenue * 100)::HUGEINT AS y
    FROM compared
)
SELECT * EXCLUDE (r, m, y),
       (sign(r - m) * ((20000 * abs(r - m) + abs(m)) // nullif(2 * abs(m), 0)))::DECIMAL(30,0)
           * 0.01 AS mom_pct,
       (sign(r - y) * ((20000 * abs(r - y) + abs(y)) // nullif(2 * abs(y), 0)))::DECIMAL(30,0)
           * 0.01 AS yoy_pct
FROM cents
