WITH loaded AS (
    SELECT *, load_date = max(load_date) OVER () AS withdrawn FROM {{linked_facts}}
), facts AS (
    SELECT * FROM loaded WHERE NOT withdrawn
)
SELECT *, EXISTS (
           FROM loaded WHERE withdrawn AND has_date AND loaded.customer_id = mart.customer_id
       ) AS refreshed
FROM {{lifetime_values}} AS mart
