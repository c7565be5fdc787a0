WITH history AS (
    SELECT customer_id, max(order_date)::DATE AS latest, sum(amount)::DECIMAL(18, 2) AS total
    FROM order_headers
    LEFT JOIN ({{priced_lines}}) USING (order_id)
    WHERE order_date < DATE '2024-07-01'
    GROUP BY ALL
)
SELECT customer_id, company_name, if(latest IS NULL, 'never_ordered', 'lapsed') AS status,
       latest AS most_recent_order_date, (DATE '2024-07-01' - latest)::INTEGER AS days_since,
       total AS lifetime_order_value
FROM customers
LEFT JOIN history USING (customer_id)
WHERE latest IS NULL OR DATE '2024-07-01' - latest > 90
