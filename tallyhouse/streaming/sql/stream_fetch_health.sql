SELECT feed_id, fetched_at::DATE - days_back::INTEGER AS window_start,
       count(*) AS n_responses,
       count(*) FILTER (http_status IS NULL) AS n_timeouts,
       count(*) FILTER (http_status NOT BETWEEN 200 AND 299) AS n_http_errors,
       count(*) FILTER (attempt > 1) AS n_retries
FROM (SELECT DISTINCT * EXCLUDE (body), unnest(range(7)) AS days_back FROM rate_responses)
GROUP BY ALL
