-- Positive rates with their place in the series and their move from the rate before.
SELECT *, row_number() OVER series AS place, lag(rate) OVER series AS previous,
       (rate - previous) / previous * 100 AS move
FROM ({{positive_rates}})
WINDOW series AS (PARTITION BY feed_id, currency ORDER BY rate_date)
