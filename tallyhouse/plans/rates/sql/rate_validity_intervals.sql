WITH marked AS (
    SELECT *, rate IS DISTINCT FROM lag(rate) OVER series AS opens
    FROM ({{finite_rates}})
    WINDOW series AS (PARTITION BY feed_id, currency ORDER BY rate_date)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY feed_id, currency ORDER BY rate_date) AS period
    FROM marked
)
SELECT feed_id, currency, min(rate_date) AS valid_from,
       lead(min(rate_date)) OVER (PARTITION BY feed_id, currency ORDER BY period) AS valid_to,
       arg_min(rate, rate_date) AS rate, count(*) AS n_days_quoted
FROM numbered
GROUP BY feed_id, currency, period
