WITH deliveries AS (
    SELECT order_id, customer_id, _loaded_at, count(*) AS lines, sum(sales) AS amount,
           list_sort(list((order_date, ship_date, ship_mode, product_id, product_name, category,
                           sub_category, sales, quantity, discount, profit, city, state, country,
                           region))) AS content
    FROM staging_orders
    WHERE order_id <> ''
    GROUP BY order_id, customer_id, _loaded_at
), compared AS (
    SELECT *, lag(content) OVER in_turn AS last_content,
           if(is_stored, lag(amount) OVER stored_in_turn, NULL) AS last_amount
    FROM (
        SELECT *, _loaded_at IN (SELECT max(_loaded_at) FROM {{accepted_batches}}
                                 GROUP BY _loaded_at::DATE) AS is_stored
        FROM deliveries
    )
    WINDOW in_turn AS (PARTITION BY order_id, customer_id ORDER BY _loaded_at),
           stored_in_turn AS (PARTITION BY order_id, customer_id, is_stored ORDER BY _loaded_at)
)
SELECT _loaded_at,
       CASE WHEN last_content IS NULL THEN 'new'
            WHEN last_content IS NOT DISTINCT FROM content THEN 'repeated'
            ELSE 'corrected' END AS delivery,
       count(*) AS order_count, sum(lines)::BIGINT AS line_count,
       coalesce(sum(amount), 0) AS delivered_sales,
       coalesce(sum(last_amount), 0) AS superseded_sales
FROM compared
GROUP BY ALL
