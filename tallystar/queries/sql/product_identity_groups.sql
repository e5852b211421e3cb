WITH RECURSIVE listings AS (
    SELECT product_id, product_name FROM staging_orders WHERE product_id IS NOT NULL
    UNION
    SELECT product_id, product_name FROM dim_product
), reachable(product_id, other) AS (
    SELECT DISTINCT product_id, product_id FROM listings
    UNION
    SELECT reachable.product_id, there.product_id
    FROM reachable
    JOIN listings AS here ON here.product_id = reachable.other AND here.product_name <> ''
    JOIN listings AS there ON there.product_name = here.product_name
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY product_id
