WITH stories AS (
    SELECT feed_id, run_date,
           [['INFO', 'Currency Report - run started'],
            ['INFO', 'Target currencies    : INR,USD,EUR,GBP,BRL,MXN,AED']]
           || [[if(status = 'complete', 'WARNING', 'ERROR'), problem]
               FOR problem IN string_split(errors, ',') IF problem <> 'None']
           || if(status = 'complete',
                 [['INFO', 'Rows in report       : ' || n_rows],
                  ['INFO', 'Currencies in report : ' || currencies],
                  ['INFO', 'Significant moves    : ' || significant],
                  ['INFO', 'Errors this run      : ' || errors],
                  ['INFO', 'Currency Report - run complete']],
                 [['ERROR', 'Aborting: insufficient data to build report.'],
                  ['INFO', 'Errors this run      : ' || errors]]) AS entries
    FROM ({{currency_run_log}})
), times AS (
    SELECT feed_id, run_date, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
    FROM rate_responses
    GROUP BY ALL
), lines AS (
    SELECT feed_id, run_date, [if(step <= 2, 0, 2), step] AS place,
           if(step <= 2, first_fetch, last_fetch) AS logged_at,
           entry[1] AS level, entry[2] AS message
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS step FROM stories)
    JOIN times USING (feed_id, run_date)
    UNION ALL
    SELECT feed_id, run_date,
           [1, response_id, list_position(['request', 'timeout', 'received', 'failure'], event)],
           logged_at, level, message
    FROM ({{rate_fetch_log}})
)
SELECT feed_id, run_date,
       (row_number() OVER (PARTITION BY feed_id, run_date ORDER BY place))::INTEGER AS line_no, level,
       printf('%s | %-8s | %s', strftime(logged_at, '%Y-%m-%d %H:%M:%S'), level, message) AS line
FROM lines
