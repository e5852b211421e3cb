-- The staged order lines with the keys that the given dimensions have for them.
WITH keyed AS (
    SELECT *,
           strftime(ordered_on, '%Y%m%d')::BIGINT AS order_date_key,
           strftime(shipped_on, '%Y%m%d')::BIGINT AS ship_date_key,
           (SELECT min(customer_key) FROM dim_customer AS known
            WHERE is_current AND known.customer_id = line.customer_id) AS customer_key,
           (SELECT min(product_key) FROM dim_product AS known
            WHERE is_current AND known.product_id = line.product_id) AS product_key,
           (SELECT min(geo_key) FROM dim_geography AS known
            WHERE known.city = line.city AND known.state = line.state
              AND known.country = line.country) AS geo_key
    FROM {{dated_lines}} AS line
)
SELECT *, customer_key IS NOT NULL AND product_key IS NOT NULL AND geo_key IS NOT NULL AS matches
FROM keyed
