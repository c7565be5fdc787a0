WITH rates AS ({{finite_rates}}), wanted AS (
    SELECT *, unnest(generate_series(DATE '2023-07-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE
                  AS day
    FROM (SELECT DISTINCT feed_id, currency FROM rates)
), paired AS (
    SELECT w.feed_id, w.currency, day AS report_date, t.rate_date,
           t.rate AS today, y.rate AS yesterday
    FROM wanted w
    ASOF JOIN rates t ON t.feed_id = w.feed_id AND t.currency = w.currency AND day >= t.rate_date
    ASOF JOIN rates y ON y.feed_id = w.feed_id AND y.currency = w.currency AND day > y.rate_date
)
SELECT *, {{change_and_flag}} FROM paired
