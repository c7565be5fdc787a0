-- One row per run, with the final response of each side.
WITH documents AS ({{response_documents}}), finals AS (
    SELECT feed_id, run_date, min(fetched_at) AS started_at,
           max(response_id) FILTER (side = 'today') AS today_id,
           max(response_id) FILTER (side = 'yesterday') AS yesterday_id
    FROM documents
    GROUP BY ALL
)
SELECT f.*,
       t.outcome IS NOT DISTINCT FROM 'ok' AS today_ok, t.rate_date AS today_date,
       y.outcome IS NOT DISTINCT FROM 'ok' AS yesterday_ok, y.rate_date AS yesterday_date
FROM finals f
LEFT JOIN documents t ON t.response_id = today_id
LEFT JOIN documents y ON y.response_id = yesterday_id
