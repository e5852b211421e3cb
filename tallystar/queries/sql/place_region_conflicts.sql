SELECT geo_key, line.region AS staged_region, place.city, place.state, place.country,
       place.region AS stored_region, count(*) AS line_count, sum(sales) AS total_revenue,
       min(_loaded_at) AS first_seen
FROM {{keyed_lines}} AS line JOIN dim_geography AS place USING (geo_key)
WHERE line.region IS DISTINCT FROM place.region
GROUP BY ALL
