WITH days AS (SELECT drop_date AS load_date FROM {{validate_drops}} WHERE sound),
lines AS (
    SELECT *, try_cast(order_date AS DATE) AS ordered_on, try_cast(ship_date AS DATE) AS shipped_on
    FROM {{sound_orders}}
), calendar AS (
    SELECT date_key, min(since) AS since
    FROM (
        SELECT date_key, DATE '0001-01-01' AS since FROM dim_date
        UNION ALL
        SELECT strftime(day, '%Y%m%d')::BIGINT, drop_date
        FROM (SELECT drop_date,
                     unnest(generate_series(min(ordered_on), max(shipped_on), INTERVAL 1 DAY)) AS day
              FROM lines GROUP BY drop_date)
    )
    GROUP BY date_key
), facts AS (
    SELECT _loaded_at::DATE AS loaded_on, false AS is_new, sales, order_date_key, ship_date_key,
           customer_key IS NULL OR product_key IS NULL AS has_null_member,
           customer_key NOT IN (SELECT customer_key FROM dim_customer) AS no_customer,
           product_key NOT IN (SELECT product_key FROM dim_product) AS no_product,
           geo_key NOT IN (SELECT geo_key FROM dim_geography) AS no_place
    FROM fact_sales
    UNION ALL
    SELECT drop_date, true, sales, strftime(ordered_on, '%Y%m%d')::BIGINT,
           strftime(shipped_on, '%Y%m%d')::BIGINT, false, false, false, false
    FROM lines
    LEFT JOIN dim_customer AS c USING (customer_id)
    LEFT JOIN {{sound_customers}} AS listed USING (customer_id)
    LEFT JOIN dim_product AS p USING (product_id)
    WHERE if(customer_key IS NULL, customer_since <= drop_date, c.is_current)
      AND (product_key IS NULL OR p.is_current)
      AND city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
), flags AS (
    SELECT load_date, loaded_on,
           unnest(['null_keys', 'negative_sales', 'not_empty', 'order_date_key', 'ship_date_key',
                   'customer_key', 'product_key', 'geo_key']) AS check_name,
           unnest([order_date_key IS NULL OR has_null_member, sales < 0, true,
                   order_date_key IS NOT NULL AND (o.since <= load_date) IS NOT TRUE,
                   ship_date_key IS NOT NULL AND (s.since <= load_date) IS NOT TRUE,
                   no_customer, no_product, no_place]) AS counts
    FROM days
    LEFT JOIN (SELECT *, loaded_on IN (SELECT load_date FROM days) AS on_drop_day FROM facts)
           ON is_new = (on_drop_day AND loaded_on <= load_date)
    LEFT JOIN calendar AS o ON o.date_key = order_date_key
    LEFT JOIN calendar AS s ON s.date_key = ship_date_key
)
SELECT load_date, check_name, count(loaded_on) FILTER (counts) AS row_count,
       count(*) FILTER (counts AND loaded_on = load_date) AS new_rows,
       (row_count > 0) = (check_name = 'not_empty') AS passed
FROM flags
GROUP BY load_date, check_name
