WITH latest AS (
    SELECT DISTINCT ON (customer_id) *, min(_loaded_at) OVER (PARTITION BY customer_id) AS since
    FROM staging_customers
    WHERE _loaded_at NOT IN (
        SELECT _loaded_at FROM {{business_key_conflicts}} WHERE entity = 'customer'
    )
    ORDER BY customer_id, _loaded_at DESC
)
SELECT * FROM dim_customer ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT customer_key, customer_id, latest.customer_name, latest.segment,
       valid_from, valid_to, is_current
FROM dim_customer JOIN latest USING (customer_id)
UNION ALL
SELECT (SELECT greatest(max(customer_key), 0) FROM dim_customer)
           + row_number() OVER (ORDER BY since, customer_id),
       customer_id, customer_name, segment, since, NULL, true
FROM latest ANTI JOIN dim_customer USING (customer_id)
