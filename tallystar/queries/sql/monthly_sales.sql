WITH totals AS (
    SELECT year, month, month_name, category, region,
           count(DISTINCT order_id) AS orders_count, sum(quantity) AS units, sum(sales) AS revenue,
           sum(profit) AS profit, sum(discount) AS discounts, count(discount) AS discounted
    FROM {{linked_facts}}
    WHERE has_date AND has_product AND has_place
    GROUP BY ALL
)
SELECT * FROM {{rounded_measures}}
