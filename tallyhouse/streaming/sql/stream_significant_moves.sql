SELECT *, lag(rate_date) OVER series AS previous_date, lag(rate) OVER series AS previous_rate,
       (rate - previous_rate) / nullif(previous_rate, 0) * 100 AS pct_change
FROM ({{finite_rates}})
WHERE currency IN ('INR', 'EUR', 'GBP', 'BRL', 'MXN')
WINDOW series AS (PARTITION BY feed_id, currency ORDER BY rate_date)
QUALIFY abs(pct_change) > 0.5
