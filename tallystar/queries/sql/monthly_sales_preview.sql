SELECT * FROM {{monthly_sales}}
ORDER BY year, month, month_name, category NULLS LAST, region NULLS LAST
LIMIT 10
