WITH calendar AS (
    SELECT d::DATE AS day
    FROM generate_series(DATE '2023-07-01', DATE '2024-06-30', INTERVAL 1 DAY) days(d)
), states AS (
    SELECT carrier, day, day - order_day AS age,
           order_day <= day AND (shipped_day IS NULL OR shipped_day > day) AS is_open
    FROM ({{timed_orders}}), calendar
    WHERE order_day IS NOT NULL
)
SELECT carrier, day,
       count(*) FILTER (is_open) AS n_open,
       count(*) FILTER (is_open AND age > 7) AS n_overdue
FROM states
GROUP BY ALL
