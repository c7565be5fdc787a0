SELECT feed_id, currency, rate_date, rate, median_rate, n_feeds,
       (rate - median_rate) / median_rate * 100 AS deviation_pct
FROM ({{positive_rates}})
JOIN ({{market_rates}}) USING (currency, rate_date)
WHERE abs(deviation_pct) > 0.5
