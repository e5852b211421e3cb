-- The last five mart columns, from a table `totals` that the including statement defines.
-- Division yields floating point here, so rounding half away from zero is done on integers.
WITH cents AS (
    SELECT *, (revenue * 100)::HUGEINT AS r, (profit * 100)::HUGEINT AS p,
           (discounts * 100)::HUGEINT AS d
    FROM totals
)
SELECT * EXCLUDE (units, revenue, profit, discounts, discounted, r, p, d),
       units::BIGINT AS units_sold, revenue AS total_revenue, profit AS total_profit,
       (sign(d) * ((200 * abs(d) + discounted) // nullif(2 * discounted, 0)))::DECIMAL(30,0)
           * 0.0001 AS avg_discount,
       (sign(p) * sign(r) * ((20000 * abs(p) + abs(r)) // nullif(2 * abs(r), 0)))::DECIMAL(30,0)
           * 0.01 AS profit_margin_pct
FROM cents
