WITH days AS (SELECT date_key AS key, min(_loaded_at) AS since FROM branch_dim_date GROUP BY 1),
customers AS (SELECT customer_key AS key, min(_loaded_at) AS since FROM branch_dim_customer GROUP BY 1),
products AS (SELECT product_key AS key, min(_loaded_at) AS since FROM branch_dim_product GROUP BY 1),
places AS (SELECT geo_key AS key, min(_loaded_at) AS since FROM branch_dim_geography GROUP BY 1),
loads AS (
    SELECT _loaded_at, count(*) AS fact_rows, sum(sales) AS amount,
           count(order_date_key) - count(*) FILTER (o.since <= _loaded_at) AS order_date_orphans,
           count(ship_date_key) - count(*) FILTER (s.since <= _loaded_at) AS ship_date_orphans,
           count(customer_key) - count(*) FILTER (c.since <= _loaded_at) AS customer_orphans,
           count(product_key) - count(*) FILTER (p.since <= _loaded_at) AS product_orphans,
           count(geo_key) - count(*) FILTER (g.since <= _loaded_at) AS geo_orphans
    FROM branch_fact_sales
    LEFT JOIN days AS o ON o.key = order_date_key
    LEFT JOIN days AS s ON s.key = ship_date_key
    LEFT JOIN customers AS c ON c.key = customer_key
    LEFT JOIN products AS p ON p.key = product_key
    LEFT JOIN places AS g ON g.key = geo_key
    GROUP BY _loaded_at
), judged AS (
    SELECT *, order_date_orphans + ship_date_orphans + customer_orphans + product_orphans
                  + geo_orphans = 0 AS accepted
    FROM loads
)
SELECT * EXCLUDE (amount),
       (sum(if(accepted, fact_rows, 0)) OVER so_far)::BIGINT AS table_rows,
       coalesce(sum(if(accepted, amount, 0)) OVER so_far, 0)::DECIMAL(38,2) AS table_sales
FROM judged
WINDOW so_far AS (ORDER BY _loaded_at)
