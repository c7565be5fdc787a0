WITH entries AS (
    SELECT response_id, bool_and(coalesce(rate > 0, false)) AS all_positive
    FROM ({{rate_documents_decode}})
    GROUP BY ALL
)
SELECT response_id, feed_id, run_date, side,
       CASE WHEN document IS NULL THEN 'not_json_object'
            WHEN outcome = 'bad_body' THEN 'bad_rates'
            WHEN all_positive IS NULL THEN 'no_rates'
            WHEN rate_date IS NULL THEN 'bad_date'
            WHEN NOT all_positive THEN 'bad_value' END AS reason
FROM ({{response_documents}})
LEFT JOIN entries USING (response_id)
WHERE http_status BETWEEN 200 AND 299 AND reason IS NOT NULL
