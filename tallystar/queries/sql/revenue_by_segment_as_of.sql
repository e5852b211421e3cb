WITH observations AS (
    SELECT customer_id, _loaded_at AS seen_at, min([segment]) AS observed
    FROM staging_customers
    GROUP BY ALL
    HAVING count(DISTINCT [segment]) = 1
), lines AS (
    SELECT *,
           coalesce(
               (SELECT arg_max(observed, seen_at) FROM observations AS known
                WHERE known.customer_id = line.customer_id AND seen_at::DATE <= line.ordered_on),
               (SELECT [segment] FROM dim_customer AS known
                WHERE known.customer_id = line.customer_id)
           ) AS found
    FROM {{dated_lines}} AS line
    WHERE ordered_on IS NOT NULL
)
SELECT year(ordered_on)::INTEGER AS year, month(ordered_on)::INTEGER AS month,
       found IS NOT NULL AS customer_known, found[1] AS segment, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count, sum(sales) AS total_revenue
FROM lines
GROUP BY ALL
