SELECT f.feed_id, run_date, side, run_date - (side = 'yesterday')::INTEGER AS rate_date,
       string_agg(c.currency, ',' ORDER BY ord) AS symbols,
       if(outcome = 'ok', 'missing_rates', outcome) AS reason
FROM ({{rate_fetch_outcomes}}) f
JOIN ({{tracked_currencies}}) c ON peg IS NULL
ANTI JOIN ({{rate_documents_decode}}) e
  ON e.response_id = f.response_id AND e.currency = c.currency AND e.rate IS NOT NULL
GROUP BY f.feed_id, run_date, side, outcome
