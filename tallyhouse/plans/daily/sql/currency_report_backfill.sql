SELECT feed_id, run_date, ord, currency, {{published_figures}}
FROM ({{run_comparisons}})
WHERE today IS NOT NULL AND yesterday IS NOT NULL
