SELECT _loaded_at, date_trunc('month', ordered_on)::DATE AS order_month, count(*) AS line_count,
       sum(sales) AS total_revenue,
       min(_loaded_at::DATE - ordered_on)::INTEGER AS min_delay_days,
       max(_loaded_at::DATE - ordered_on)::INTEGER AS max_delay_days,
       row_number() OVER (PARTITION BY order_month ORDER BY _loaded_at) > 1 AS reopens_month
FROM {{dated_lines}}
WHERE ordered_on IS NOT NULL
GROUP BY _loaded_at, order_month
