WITH named AS (
    SELECT DISTINCT _loaded_at, city, state, country, region FROM staging_orders
), unseen AS (
    SELECT * FROM named ANTI JOIN dim_geography USING (city, state, country)
    QUALIFY (city || state || country) IS NULL OR 1 = row_number() OVER (
        PARTITION BY city, state, country ORDER BY _loaded_at, region NULLS LAST
    )
)
SELECT * FROM dim_geography
UNION ALL
SELECT (SELECT greatest(max(geo_key), 0) FROM dim_geography) + row_number() OVER (
           ORDER BY _loaded_at, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST,
                    region NULLS FIRST
       ),
       city, state, country, region
FROM unseen
