SELECT carrier, date_trunc('month', order_date)::DATE AS month,
       count(*) AS n_orders,
       count(shipped_date) AS n_shipped,
       count(*) FILTER (days_to_ship > 7) AS n_delayed,
       avg((days_to_ship > 7)::INTEGER) AS delayed_share,
       avg(days_to_ship) AS mean_days,
       median(days_to_ship)::DOUBLE AS median_days,
       max(days_to_ship) AS max_days
FROM ({{timed_orders}})
WHERE order_date IS NOT NULL
GROUP BY ALL
