SELECT feed_id, currency, date_trunc('month', rate_date)::DATE AS month, count(*) AS n_days,
       arg_min(rate, rate_date) AS open_rate, arg_max(rate, rate_date) AS close_rate,
       min(rate) AS low_rate, max(rate) AS high_rate, avg(rate) AS mean_rate,
       count(*) FILTER (abs(move) > 0.5) AS n_significant
FROM ({{published_moves}})
GROUP BY ALL
