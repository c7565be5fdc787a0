SELECT feed_id, run_date, today_date, yesterday_date, (run_date - today_date)::INTEGER AS age_days,
       today_date = yesterday_date AS same_publication, isodow(run_date) >= 6 AS weekend
FROM ({{settled_runs}})
WHERE today_ok AND yesterday_ok AND yesterday_date IS NOT NULL AND today_date < run_date
