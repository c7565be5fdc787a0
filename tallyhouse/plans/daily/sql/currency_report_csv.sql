WITH report AS ({{currency_report}})
SELECT DISTINCT feed_id, 1 AS line_no,
       'Currency,Today_Rate_USD,Yesterday_Rate_USD,Pct_Change,Significant' AS line
FROM report
UNION ALL
SELECT feed_id, 1 + (row_number() OVER (PARTITION BY feed_id ORDER BY ord))::INTEGER,
       regexp_replace(
           printf('%s,%.6f,%.6f,%.4f,%s',
                  currency, today_rate_usd, yesterday_rate_usd, pct_change, significant),
           '(\.\d+?)0+,', '\1,', 'g')
FROM report
