SELECT feed_id, currency, rate_date, rate, response_id
FROM ({{rate_documents_decode}})
WHERE rate IS NOT NULL AND rate_date IS NOT NULL
QUALIFY response_id = max(response_id) OVER (PARTITION BY feed_id, currency, rate_date)
