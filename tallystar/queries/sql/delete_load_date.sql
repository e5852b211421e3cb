SELECT _loaded_at::DATE AS load_date, count(*) AS fact_rows, sum(sales) AS total_revenue,
       min(sale_key) AS min_sale_key, max(sale_key) AS max_sale_key
FROM fact_sales
WHERE _loaded_at::DATE < (SELECT max(_loaded_at)::DATE FROM fact_sales)
GROUP BY ALL
