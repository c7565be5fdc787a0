WITH rates AS ({{finite_rates}}), series AS (
    SELECT feed_id, currency, min(rate_date) AS first_day, max(rate_date) AS last_day
    FROM rates
    WHERE currency IN ('INR', 'EUR', 'GBP', 'BRL', 'MXN')
    GROUP BY ALL
), due AS (
    SELECT * FROM series JOIN (SELECT DISTINCT rate_date AS day FROM rates) ON day > first_day
), fallbacks AS (
    SELECT d.*, r.rate_date
    FROM due d
    ASOF JOIN rates r ON r.feed_id = d.feed_id AND r.currency = d.currency AND day >= r.rate_date
)
SELECT feed_id, currency, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_missed,
       rate_date AS last_rate_date, rate_date = last_day AS ongoing
FROM fallbacks
WHERE day <> rate_date
GROUP BY ALL
