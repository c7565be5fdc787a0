SELECT feed_id, attempt,
       count(DISTINCT response_id) AS n_requests,
       count(DISTINCT response_id) FILTER (http_status IS NULL) AS n_timeouts,
       count(DISTINCT response_id) FILTER (http_status NOT BETWEEN 200 AND 299) AS n_http_errors,
       n_requests - n_timeouts - n_http_errors AS n_answered,
       n_answered / n_requests AS answered_share
FROM rate_responses
GROUP BY feed_id, attempt
