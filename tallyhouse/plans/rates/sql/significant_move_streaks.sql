WITH significant AS (
    SELECT *, if(move > 0, 'up', 'down') AS direction,
           place - row_number() OVER (PARTITION BY feed_id, currency, move > 0 ORDER BY rate_date)
               AS streak
    FROM ({{published_moves}})
    WHERE abs(move) > 0.5
)
SELECT feed_id, currency, min(rate_date) AS start_date, max(rate_date) AS end_date, direction,
       count(*) AS n_moves,
       (arg_max(rate, rate_date) - arg_min(previous, rate_date))
           / arg_min(previous, rate_date) * 100 AS total_pct_change
FROM significant
GROUP BY feed_id, currency, direction, streak
HAVING count(*) >= 2
