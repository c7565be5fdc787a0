WITH entries AS ({{rate_documents_decode}}), complete AS (
    SELECT * FROM ({{settled_runs}}) WHERE today_ok AND yesterday_ok
)
SELECT later.feed_id, later.run_date, y.currency, y.rate_date, earlier.run_date AS reported_on,
       t.rate AS reported_rate, y.rate AS restated_rate,
       if(t.rate = 0, 0, (y.rate - t.rate) / t.rate * 100) AS pct_change,
       if(abs(pct_change) > 0.5, 'Yes', 'No') AS significant
FROM complete later
ASOF JOIN complete earlier ON earlier.feed_id = later.feed_id AND later.run_date > earlier.run_date
JOIN entries t ON t.response_id = earlier.today_id
JOIN entries y ON y.response_id = later.yesterday_id AND y.currency = t.currency
WHERE y.currency IN ('INR', 'EUR', 'GBP', 'BRL', 'MXN')
  AND y.rate_date = t.rate_date AND y.rate <> t.rate
