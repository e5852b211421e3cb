SELECT full_date, count(sale_key) AS open_lines, coalesce(sum(sales), 0) AS open_revenue
FROM (SELECT DISTINCT full_date FROM dim_date) AS days
LEFT JOIN {{linked_facts}} AS facts
  ON order_date <= full_date AND coalesce(ship_date, 'infinity'::DATE) > full_date
GROUP BY full_date
