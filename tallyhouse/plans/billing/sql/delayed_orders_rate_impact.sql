WITH rates AS ({{positive_rates}}), delayed AS (
    SELECT *
    FROM ({{timed_orders}})
    JOIN customers USING (customer_id)
    WHERE days_to_ship > 7 AND billing_currency NOT IN ('USD', 'AED')
)
SELECT order_id, customer_id, billing_currency, days_to_ship, o.rate AS order_rate,
       s.rate AS ship_rate, (s.rate - o.rate) / o.rate * 100 AS pct_change,
       if(abs(pct_change) > 0.5, 'Yes', 'No') AS significant
FROM delayed d
ASOF JOIN rates o
  ON o.feed_id = d.feed_id AND o.currency = billing_currency AND order_day >= o.rate_date
ASOF JOIN rates s
  ON s.feed_id = d.feed_id AND s.currency = billing_currency AND shipped_day >= s.rate_date
