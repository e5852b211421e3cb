WITH verdicts AS (
    SELECT _loaded_at,
           unnest(['sales_not_negative', 'quantity_positive', 'discount_in_range']) AS rule_name,
           unnest([sales >= 0, quantity > 0, discount >= 0 AND discount <= 1]) AS kept
    FROM staging_orders
)
SELECT _loaded_at, rule_name, count(*) AS total_rows, count(*) - count(kept) AS null_rows,
       count(*) FILTER (NOT kept) AS failed_rows, failed_rows = 0 AS passed
FROM verdicts
GROUP BY _loaded_at, rule_name
