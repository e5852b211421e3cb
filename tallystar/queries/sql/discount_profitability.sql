WITH bands AS (
    SELECT category, segment,
           CASE WHEN discount = 0 THEN 'none'
                WHEN discount > 0 AND discount <= 0.15 THEN 'low'
                WHEN discount > 0.15 AND discount <= 0.35 THEN 'medium'
                WHEN discount > 0.35 AND discount <= 1 THEN 'high'
                ELSE 'invalid' END AS discount_band,
           count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_lines,
           sum(sales) AS total_revenue, sum(profit) AS total_profit,
           (sum(sales) * 100)::HUGEINT AS r, (sum(profit) * 100)::HUGEINT AS p
    FROM {{linked_facts}}
    WHERE has_product AND has_customer
    GROUP BY ALL
)
SELECT * EXCLUDE (r, p),
       (sign(p) * sign(r) * ((20000 * abs(p) + abs(r)) // nullif(2 * abs(r), 0)))::DECIMAL(30,0)
           * 0.01 AS profit_margin_pct
FROM bands
