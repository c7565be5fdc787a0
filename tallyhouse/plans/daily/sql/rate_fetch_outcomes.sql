WITH documents AS ({{response_documents}}), fetches AS (
    SELECT feed_id, run_date, side,
           count(response_id) AS n_attempts,
           count(response_id) FILTER (http_status IS NULL) AS n_timeouts,
           max(response_id) AS response_id
    FROM (SELECT DISTINCT feed_id, run_date, unnest(['today', 'yesterday']) AS side FROM documents)
    LEFT JOIN documents USING (feed_id, run_date, side)
    GROUP BY ALL
), brought AS (
    SELECT response_id, count(rate) AS n
    FROM ({{rate_documents_decode}})
    WHERE currency IN ('INR', 'EUR', 'GBP', 'BRL', 'MXN')
    GROUP BY ALL
)
SELECT f.*, coalesce(outcome, 'not_fetched') AS outcome, coalesce(n, 0)::INTEGER AS n_source_rates,
       min(coalesce(n, 0)) OVER (PARTITION BY f.feed_id, f.run_date) > 0 AS run_has_data
FROM fetches f
LEFT JOIN documents USING (response_id)
LEFT JOIN brought USING (response_id)
