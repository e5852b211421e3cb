SELECT year, month, region, total_revenue, profit_margin_pct,
       rank() OVER (ORDER BY year, month, total_revenue DESC NULLS FIRST) AS sort_rank
FROM {{monthly_sales}}
