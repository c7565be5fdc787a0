SELECT feed_id, currency, rate_date, move AS pct_change,
       list_aggregate(recent, 'stddev_samp') AS volatility, abs(move) > 3 * volatility AS unusual
FROM (
    SELECT *, list(move) OVER (PARTITION BY feed_id, currency ORDER BY rate_date
                               ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS recent
    FROM ({{published_moves}})
    WHERE move IS NOT NULL
)
WHERE len(recent) = 20
