SELECT *, year * 100 + month IN (
           SELECT year * 100 + month FROM {{linked_facts}}
           WHERE has_date AND has_product AND has_place
             AND load_date = (SELECT max(_loaded_at)::DATE FROM fact_sales)
       ) AS refreshed
FROM {{monthly_sales}}
