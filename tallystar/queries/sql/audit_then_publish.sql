SELECT _loaded_at::DATE AS load_date, count(*) AS fact_rows,
       count(*) FILTER (list_count([order_date_key, customer_key, product_key]) < 3)
           AS null_key_rows,
       count(*) FILTER (sales < 0) AS negative_sales_rows,
       null_key_rows + negative_sales_rows = 0 AS published,
       if(published, fact_rows, 0) AS visible_rows
FROM fact_sales
GROUP BY load_date
