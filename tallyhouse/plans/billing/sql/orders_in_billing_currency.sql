WITH valued AS (
    SELECT order_id, customer_id, billing_currency, feed_id, order_date::DATE AS day,
           sum(amount)::DECIMAL(18, 2) AS value_usd
    FROM ({{priced_lines}})
    JOIN order_headers USING (order_id)
    JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT order_id, customer_id, billing_currency, value_usd,
       if(peg IS NULL, r.rate_date, NULL) AS rate_date, coalesce(peg, r.rate) AS rate,
       value_usd::DOUBLE * coalesce(peg, r.rate) AS value_billed
FROM valued v
ASOF LEFT JOIN ({{positive_rates}}) r
  ON r.feed_id = v.feed_id AND r.currency = billing_currency AND day >= r.rate_date
LEFT JOIN ({{tracked_currencies}}) c ON c.currency = billing_currency
