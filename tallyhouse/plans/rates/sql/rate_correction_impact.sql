WITH days AS (
    SELECT feed_id, currency, rate_date, count(DISTINCT quote_id) AS n_versions,
           arg_min(rate, quote_id) AS first_rate, arg_max(rate, quote_id) AS final_rate
    FROM rate_history
    WHERE isfinite(rate)
    GROUP BY ALL
)
SELECT *,
       lag(final_rate) OVER (PARTITION BY feed_id, currency ORDER BY rate_date) AS previous_rate,
       CASE WHEN abs((first_rate - previous_rate) / nullif(previous_rate, 0) * 100) > 0.5 THEN 'Yes'
            WHEN previous_rate IS NOT NULL THEN 'No' END AS first_significant,
       CASE WHEN abs((final_rate - previous_rate) / nullif(previous_rate, 0) * 100) > 0.5 THEN 'Yes'
            WHEN previous_rate IS NOT NULL THEN 'No' END AS final_significant
FROM days
QUALIFY first_rate <> final_rate
