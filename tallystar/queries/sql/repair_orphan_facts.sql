WITH labelled AS (
    SELECT f.customer_key, f.product_key, f.geo_key, sales,
           coalesce(d.year, year(try_cast(
               CASE WHEN order_date_key BETWEEN 10101 AND 99991231 THEN printf('%04d-%d-%d',
                   order_date_key // 10000, order_date_key // 100 % 100, order_date_key % 100)
               END AS DATE)))::INTEGER AS year,
           if(c.customer_key IS NULL, 'Unknown', segment) AS segment,
           if(p.product_key IS NULL, 'Unknown', category) AS category,
           if(g.geo_key IS NULL, 'Unknown', region) AS region
    FROM fact_sales AS f
    LEFT JOIN dim_date AS d ON date_key = order_date_key
    LEFT JOIN dim_customer AS c ON c.customer_key = f.customer_key
    LEFT JOIN dim_product AS p ON p.product_key = f.product_key
    LEFT JOIN dim_geography AS g ON g.geo_key = f.geo_key
)
SELECT year, segment, category, region, count(*) AS fact_rows,
       count(DISTINCT coalesce(customer_key::VARCHAR, 'none')) AS customer_count,
       count(DISTINCT coalesce(product_key::VARCHAR, 'none')) AS product_count,
       count(DISTINCT coalesce(geo_key::VARCHAR, 'none')) AS place_count,
       sum(sales)::DECIMAL(38,2) AS total_revenue
FROM labelled
GROUP BY year, segment, category, region
