SELECT response_id, feed_id, base, rate_date, entry.key AS currency,
       CASE WHEN entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN entry.value::DOUBLE END AS rate
FROM (SELECT * FROM ({{response_documents}}) WHERE outcome = 'ok'),
     json_each(document, '$.rates') entry
QUALIFY row_number() OVER (PARTITION BY response_id, entry.key ORDER BY entry.id DESC) = 1
