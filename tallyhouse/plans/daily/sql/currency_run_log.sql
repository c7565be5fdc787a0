WITH lists AS (
    SELECT feed_id, run_date, count(pct_change) AS n_rows,
           string_agg(currency, ',' ORDER BY ord) FILTER (pct_change IS NOT NULL) AS reported,
           string_agg(currency, ',' ORDER BY ord) FILTER (significant = 'Yes') AS moved,
           string_agg('Missing data for ' || currency, ',' ORDER BY ord)
               FILTER (pct_change IS NULL) AS skipped
    FROM ({{run_comparisons}})
    GROUP BY ALL
)
SELECT feed_id, run_date, strftime(started_at, '%Y-%m-%d %H:%M:%S') AS started_at,
       if(today_ok AND yesterday_ok, 'complete', 'aborted') AS status,
       coalesce(n_rows, 0)::INTEGER AS n_rows,
       coalesce(reported, 'None') AS currencies,
       coalesce(moved, 'None') AS significant,
       coalesce(nullif(concat_ws(',', if(today_ok, NULL, 'Today fetch error'),
                                 if(yesterday_ok, NULL, 'Yesterday fetch error'), skipped), ''),
                'None') AS errors
FROM ({{settled_runs}})
LEFT JOIN lists USING (feed_id, run_date)
