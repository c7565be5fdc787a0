WITH quoted AS (
    SELECT feed_id, currency, arg_max(rate, rate_date) AS latest,
           arg_max(rate, rate_date) FILTER (rate_date < DATE '2024-06-12') AS earlier
    FROM ({{finite_rates}})
    WHERE rate_date <= DATE '2024-06-12'
    GROUP BY ALL
), paired AS (
    SELECT *, if(isfinite(pegged_rate), pegged_rate, latest) AS today,
           if(isfinite(pegged_rate), pegged_rate, earlier) AS yesterday,
           if(NOT isnan(threshold_pct), threshold_pct, 0.5) AS threshold
    FROM rate_watchlists
    LEFT JOIN quoted USING (feed_id, currency)
)
SELECT entry_id, feed_id, list_name, ord, currency, today, yesterday, pct_change,
       CASE WHEN abs(pct_change) > threshold THEN 'Yes' WHEN pct_change IS NOT NULL THEN 'No' END
           AS significant,
       if(pct_change IS NULL, 'missing', 'ok') AS status
FROM (SELECT *, {{change_and_flag}} FROM paired)
