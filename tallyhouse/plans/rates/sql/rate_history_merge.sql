SELECT feed_id, currency, rate_date, coalesce(s.rate, t.rate) AS rate, t.rate AS old_rate,
       CASE WHEN t.rate IS NULL THEN 'inserted'
            WHEN s.rate IS NULL THEN 'kept'
            WHEN s.rate = t.rate THEN 'unchanged'
            ELSE 'updated' END AS action
FROM ({{finite_rates}}) t
FULL JOIN ({{rate_ingest_stream}}) s USING (feed_id, currency, rate_date)
