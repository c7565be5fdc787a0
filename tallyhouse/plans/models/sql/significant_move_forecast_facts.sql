-- The moves that are scored, and their true flag.
SELECT feed_id, currency, rate_date, if(abs(move) > 0.5, 'Yes', 'No') AS significant
FROM ({{published_moves}})
WHERE move IS NOT NULL AND rate_date >= DATE '2024-04-01'
  AND currency IN ('INR', 'EUR', 'GBP', 'BRL', 'MXN')
