WITH fetches AS (
    SELECT *, if(side = 'today', run_date, run_date - 1)::VARCHAR AS day
    FROM ({{response_documents}})
    WHERE side IN ('today', 'yesterday')
), events AS (
    SELECT response_id, 'request' AS event, 'INFO' AS level,
           'Fetching rates for ' || day || ' → /' || if(side = 'today', 'latest', day)
               || '?from=USD&to=INR,EUR,GBP,BRL,MXN' AS message
    FROM fetches WHERE attempt = 1
    UNION ALL
    SELECT response_id, 'timeout', 'WARNING', 'Attempt ' || attempt || ' timed out, retrying...'
    FROM fetches WHERE outcome = 'timed_out'
    UNION ALL
    SELECT response_id, 'received', 'INFO',
           'Rates received for: [' || array_to_string(
               [chr(39) || code || chr(39)
                FOR code IN ['INR', 'USD', 'EUR', 'GBP', 'BRL', 'MXN', 'AED']
                IF code IN ('USD', 'AED') OR list_contains(json_keys(document, '$.rates'), code)],
               ', ') || ']'
    FROM fetches WHERE outcome = 'ok'
    UNION ALL
    SELECT response_id, 'failure', 'ERROR',
           'Failed to fetch ' || upper(side) || chr(39) || 's rates: '
               || CASE outcome WHEN 'http_error' THEN 'HTTP ' || http_status
                               ELSE replace(outcome, '_', ' ') END
    FROM fetches WHERE outcome <> 'ok' AND (outcome <> 'timed_out' OR attempt = 3)
)
SELECT response_id, event, feed_id, run_date, side, fetched_at AS logged_at, level, message
FROM events JOIN fetches USING (response_id)
