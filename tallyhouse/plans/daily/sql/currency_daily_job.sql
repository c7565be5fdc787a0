SELECT feed_id, output, status, n_rows, currencies, significant
FROM ({{currency_run_log}}), unnest(['csv', 'console', 'log']) AS outputs(output)
WHERE run_date = DATE '2024-08-13' AND (status = 'complete' OR output = 'log')
