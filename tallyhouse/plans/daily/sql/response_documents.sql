-- Each response once, with what its body holds.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END
                  AS document
    FROM (SELECT DISTINCT * FROM rate_responses)
)
SELECT *,
       CASE WHEN http_status IS NULL THEN 'timed_out'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN document IS NULL OR json_type(document, '$.rates') <> 'OBJECT' THEN 'bad_body'
            ELSE 'ok' END AS outcome,
       if(json_type(document, '$.base') = 'VARCHAR', document ->> '$.base', NULL) AS base,
       if(regexp_full_match(document ->> '$.date', '\d{4}-\d\d-\d\d'),
          try_cast(document ->> '$.date' AS DATE), NULL) AS rate_date
FROM parsed
