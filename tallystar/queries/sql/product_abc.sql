WITH products AS (
    SELECT product_id, sum(sales) AS revenue
    FROM {{linked_facts}}
    WHERE current_product
    GROUP BY product_id
    HAVING revenue > 0
)
SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS cumulative_revenue,
       CASE WHEN 5 * (cumulative_revenue - revenue) < 4 * sum(revenue) OVER () THEN 'A'
            WHEN 20 * (cumulative_revenue - revenue) < 19 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM products
