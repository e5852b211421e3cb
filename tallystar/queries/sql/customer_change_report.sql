WITH newest AS (
    SELECT * FROM staging_customers WHERE customer_id IS NOT NULL
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY customer_id)
), staged AS (
    SELECT customer_id, _loaded_at AS staged_at,
           count(DISTINCT [customer_name, segment]) > 1 AS torn,
           min(customer_name) AS staged_name, min(segment) AS staged_segment
    FROM newest
    GROUP BY ALL
)
SELECT customer_id,
       CASE WHEN staged_at IS NULL THEN 'not_staged'
            WHEN torn THEN 'conflict'
            WHEN customer_key IS NULL THEN 'new'
            WHEN staged_name IS DISTINCT FROM customer_name
              OR staged_segment IS DISTINCT FROM segment THEN 'changed'
            ELSE 'unchanged' END AS change_type,
       staged_at, customer_name AS old_name, if(torn, NULL, staged_name) AS new_name,
       segment AS old_segment, if(torn, NULL, staged_segment) AS new_segment
FROM staged FULL JOIN dim_customer USING (customer_id)
