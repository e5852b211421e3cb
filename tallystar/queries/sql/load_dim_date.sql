WITH days AS (
    SELECT unnest(generate_series(min(ordered_on), max(shipped_on), INTERVAL 1 DAY))::DATE AS day
    FROM {{dated_lines}}
    GROUP BY _loaded_at
    HAVING NOT bool_or(unreadable)
)
SELECT * FROM dim_date
UNION ALL
SELECT DISTINCT strftime(day, '%Y%m%d')::BIGINT AS day_key, day, year(day)::INTEGER,
       quarter(day)::INTEGER, month(day)::INTEGER, monthname(day), week(day)::INTEGER,
       (isodow(day) - 1)::INTEGER, dayname(day), isodow(day) > 5
FROM days
WHERE day_key NOT IN (SELECT date_key FROM dim_date)
