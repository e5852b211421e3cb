-- Recency, frequency and revenue of each current customer.
SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
       count(DISTINCT order_id) AS total_orders, coalesce(sum(sales), 0) AS revenue
FROM {{linked_facts}}
WHERE has_date AND current_customer
GROUP BY customer_id
