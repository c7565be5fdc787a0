SELECT * EXCLUDE (run_date)
FROM ({{currency_report_backfill}})
WHERE run_date = DATE '2024-08-13'
