WITH accepted AS {{accepted_batches}}, staged_customers AS (
    SELECT customer_id, min(_loaded_at) AS since, last(segment ORDER BY _loaded_at) AS latest
    FROM staging_customers SEMI JOIN accepted USING (_loaded_at)
    GROUP BY customer_id
), staged_products AS (
    SELECT product_id, min(_loaded_at) AS since, last(category ORDER BY _loaded_at) AS latest
    FROM staging_orders SEMI JOIN accepted USING (_loaded_at)
    GROUP BY product_id
), customers AS (
    SELECT customer_key, customer_id, if(since IS NULL, segment, latest) AS segment,
           CASE WHEN customer_key IS NULL THEN since
                WHEN is_current THEN '-infinity'::TIMESTAMP END AS usable_from
    FROM dim_customer FULL JOIN staged_customers USING (customer_id)
), products AS (
    SELECT product_key, product_id, if(since IS NULL, category, latest) AS category,
           product_key IS NULL OR is_current AS usable
    FROM dim_product FULL JOIN staged_products USING (product_id)
), facts AS (
    SELECT _loaded_at, segment, category, order_id, quantity, sales
    FROM fact_sales LEFT JOIN customers USING (customer_key) LEFT JOIN products USING (product_key)
    WHERE _loaded_at::DATE NOT IN (SELECT _loaded_at::DATE FROM accepted)
    UNION ALL
    SELECT _loaded_at, segment, products.category, order_id, quantity, sales
    FROM staging_orders JOIN customers USING (customer_id) JOIN products USING (product_id)
    WHERE usable AND usable_from <= _loaded_at AND (city || state || country) IS NOT NULL
      AND _loaded_at IN (SELECT max(_loaded_at) FROM accepted GROUP BY _loaded_at::DATE)
)
SELECT _loaded_at::DATE AS load_date, segment, category, count(*) AS fact_rows,
       count(DISTINCT order_id) AS orders_count, sum(quantity)::BIGINT AS units_sold,
       sum(sales) AS total_revenue
FROM facts
GROUP BY ALL
