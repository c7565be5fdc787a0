-- The last finite quote of each feed, currency and day.
SELECT feed_id, currency, rate_date, rate
FROM rate_history
WHERE isfinite(rate)
QUALIFY row_number() OVER (PARTITION BY feed_id, currency, rate_date ORDER BY quote_id DESC) = 1
