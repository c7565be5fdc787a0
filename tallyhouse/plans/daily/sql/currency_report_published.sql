SELECT *
FROM ({{currency_report_backfill}})
QUALIFY run_date = max(run_date) OVER (PARTITION BY feed_id)
