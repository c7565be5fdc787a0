SELECT feed_id, run_date, ord, currency,
       CASE WHEN today IS NULL AND yesterday IS NULL THEN 'both'
            WHEN today IS NULL THEN 'today'
            ELSE 'yesterday' END AS missing_side,
       'Missing data for ' || currency AS message
FROM ({{run_comparisons}})
WHERE today IS NULL OR yesterday IS NULL
