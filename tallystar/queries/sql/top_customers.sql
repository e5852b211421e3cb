SELECT row_number() OVER (ORDER BY lifetime_revenue DESC NULLS FIRST, customer_id) AS sort_rank,
       customer_name, segment, total_orders, lifetime_revenue
FROM {{customer_ltv}}
QUALIFY sort_rank <= 10
