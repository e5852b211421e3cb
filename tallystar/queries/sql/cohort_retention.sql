WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
                  AS cohort_month
    FROM {{linked_facts}}
    WHERE has_date AND current_customer
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS active_customers, coalesce(sum(sales), 0) AS revenue
    FROM lines
    GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active_customers,
       ((20000 * active_customers + cohort_size) // (2 * cohort_size))::DECIMAL(30,0) * 0.01
           AS retention_pct,
       revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
FROM cells JOIN sizes USING (cohort_month)
