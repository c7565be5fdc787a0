-- The median over all feeds per currency and day.
SELECT currency, rate_date, len(sorted) AS n_feeds,
       (sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1]) / 2 AS median_rate
FROM (
    SELECT currency, rate_date, list(rate ORDER BY rate) AS sorted
    FROM ({{positive_rates}})
    GROUP BY ALL
)
