SELECT category, sub_category, units_sold, total_revenue,
       rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS sort_rank
FROM {{product_performance}}
