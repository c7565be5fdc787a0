WITH reported AS (
    SELECT * FROM ({{run_comparisons}}) WHERE today IS NOT NULL AND yesterday IS NOT NULL
), market AS (
    SELECT run_date, currency, count(*) AS n,
           median(today) AS today, median(yesterday) AS yesterday
    FROM reported
    WHERE today > 0 AND yesterday > 0 AND isfinite(today) AND isfinite(yesterday)
    GROUP BY run_date, currency
), gaps AS (
    SELECT feed_id, run_date, ord, currency,
           if(today_ok AND yesterday_ok, 'missing_rate', 'aborted') AS reason
    FROM ({{settled_runs}})
    JOIN ({{tracked_currencies}}) ON peg IS NULL
    ANTI JOIN reported USING (feed_id, run_date, currency)
)
SELECT gaps.*, coalesce(n, 0) AS n_feeds, today, yesterday,
       (today - yesterday) / yesterday * 100 AS pct_change,
       CASE abs(pct_change) > 0.5 WHEN true THEN 'Yes' WHEN false THEN 'No' END AS significant
FROM gaps
LEFT JOIN market USING (run_date, currency)
