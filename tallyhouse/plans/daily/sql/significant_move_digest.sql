SELECT run_date, currency, count(pct_change) AS n_feeds,
       count(*) FILTER (pct_change > 0.5) AS n_up,
       count(*) FILTER (pct_change < -0.5) AS n_down,
       n_up > n_feeds / 2 OR n_down > n_feeds / 2 AS confirmed
FROM ({{run_comparisons}})
GROUP BY run_date, currency
HAVING n_up + n_down > 0
