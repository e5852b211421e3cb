WITH accepted AS {{accepted_batches}}, segments AS (
    SELECT customer_id, segment, _loaded_at
    FROM staging_customers SEMI JOIN accepted USING (_loaded_at)
    UNION SELECT customer_id, segment, valid_from FROM dim_customer WHERE is_current
), facts AS (
    SELECT _loaded_at, segment, category, order_id, quantity, sales
    FROM {{linked_facts}}
    WHERE load_date NOT IN (SELECT _loaded_at::DATE FROM accepted)
    UNION ALL
    SELECT _loaded_at, segment, category, order_id, quantity, sales
    FROM staging_orders ASOF JOIN segments USING (customer_id, _loaded_at)
    WHERE (city || state || country) IS NOT NULL
      AND _loaded_at IN (SELECT max(_loaded_at) FROM accepted GROUP BY _loaded_at::DATE)
)
SELECT _loaded_at::DATE AS load_date, segment, category, count(*) AS fact_rows,
       count(DISTINCT order_id) AS orders_count, sum(quantity)::BIGINT AS units_sold,
       sum(sales) AS total_revenue
FROM facts
GROUP BY ALL
