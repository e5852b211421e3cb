SELECT year, region,
       row_number() OVER (market ORDER BY sum(sales) DESC, product_id)::INTEGER AS sort_rank,
       product_id, product_name, sum(sales) AS total_revenue,
       sum(sum(sales)) OVER market AS region_revenue
FROM {{linked_facts}}
WHERE sales IS NOT NULL AND has_date AND has_place AND current_product
GROUP BY year, region, product_id, product_name
WINDOW market AS (PARTITION BY year, region)
QUALIFY sort_rank <= 5
