WITH rates AS ({{finite_rates}}), wanted AS (
    SELECT * FROM (SELECT DISTINCT feed_id, rate_date FROM rates), ({{tracked_currencies}})
)
SELECT feed_id, rate_date, ord, currency, coalesce(peg, r.rate) AS rate,
       if(peg IS NULL, 'source', 'peg') AS origin, if(peg IS NULL, NULL, r.rate) AS overridden_rate
FROM wanted
LEFT JOIN rates r USING (feed_id, rate_date, currency)
WHERE coalesce(peg, r.rate) IS NOT NULL
