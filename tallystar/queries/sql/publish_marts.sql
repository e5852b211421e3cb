WITH sums(mart, row_count, units, revenue, profit) AS (
    SELECT 'monthly_sales', count(*), sum(units_sold), sum(total_revenue), sum(total_profit)
    FROM {{monthly_sales}}
    UNION ALL
    SELECT 'customer_ltv', count(*), sum(total_units), sum(lifetime_revenue), sum(lifetime_profit)
    FROM {{customer_ltv}}
    UNION ALL
    SELECT 'product_performance', count(*), sum(units_sold), sum(total_revenue), sum(total_profit)
    FROM {{product_performance}}
)
SELECT mart, row_count, coalesce(units, 0)::BIGINT AS units, coalesce(revenue, 0) AS revenue,
       coalesce(profit, 0) AS profit,
       (SELECT coalesce(sum(sales), 0) FROM fact_sales) - coalesce(revenue, 0) AS uncovered_revenue
FROM sums
