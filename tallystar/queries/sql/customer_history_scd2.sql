WITH states AS (
    SELECT customer_id, [customer_name, segment] AS state, NULL AS since
    FROM dim_customer WHERE is_current
    UNION ALL
    SELECT customer_id, min([customer_name, segment]), _loaded_at
    FROM staging_customers WHERE customer_id IS NOT NULL
    GROUP BY customer_id, _loaded_at
    HAVING count(DISTINCT [customer_name, segment]) = 1
), versions AS (
    SELECT * FROM states
    QUALIFY since IS NOT NULL AND state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY customer_id ORDER BY since NULLS FIRST
    )
), closings AS (
    SELECT customer_id, true AS is_current, min(since) AS closed FROM versions GROUP BY customer_id
)
SELECT customer_key, customer_id, customer_name, segment, valid_from,
       coalesce(closed, valid_to) AS valid_to, is_current AND closed IS NULL AS is_current
FROM dim_customer LEFT JOIN closings USING (customer_id, is_current)
UNION ALL
SELECT (SELECT greatest(max(customer_key), 0) FROM dim_customer)
           + row_number() OVER (ORDER BY since, customer_id),
       customer_id, state[1], state[2], since,
       lead(since) OVER timeline, lead(since) OVER timeline IS NULL
FROM versions
WINDOW timeline AS (PARTITION BY customer_id ORDER BY since)
