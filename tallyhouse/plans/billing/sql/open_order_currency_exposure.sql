WITH latest AS (
    SELECT feed_id, currency AS billing_currency, arg_max(rate, rate_date) AS current_rate
    FROM ({{positive_rates}})
    WHERE rate_date <= DATE '2024-06-14'
    GROUP BY ALL
), held AS (
    SELECT feed_id, b.billing_currency, count(*) AS n_orders,
           sum(value_usd)::DECIMAL(18, 2) AS value_usd, fsum(value_billed) AS value_billed
    FROM ({{orders_in_billing_currency}}) b
    JOIN customers USING (customer_id)
    JOIN ({{timed_orders}}) USING (order_id)
    WHERE order_day <= DATE '2024-06-14' AND coalesce(shipped_day > DATE '2024-06-14', true)
      AND rate_date IS NOT NULL AND value_usd IS NOT NULL
    GROUP BY ALL
)
SELECT held.*, current_rate, value_billed / current_rate AS current_value_usd
FROM held
JOIN latest USING (feed_id, billing_currency)
