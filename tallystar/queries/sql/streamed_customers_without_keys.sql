-- The customer dimension after the stream. New keys depend on the order of arrival.
WITH winners AS (
    SELECT DISTINCT ON (customer_id) *
    FROM staging_customers WHERE customer_id IS NOT NULL
    ORDER BY customer_id, _loaded_at DESC, customer_name DESC NULLS LAST, segment DESC NULLS LAST
)
SELECT customer_id,
       if(_loaded_at IS NULL, given.customer_name, winners.customer_name) AS customer_name,
       if(_loaded_at IS NULL, given.segment, winners.segment) AS segment,
       if(customer_key IS NULL, true, is_current) AS is_current, _loaded_at AS last_loaded_at
FROM dim_customer AS given FULL JOIN winners USING (customer_id)
