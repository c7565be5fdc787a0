WITH totals AS (
    SELECT order_id, customer_id, order_date::DATE AS order_date,
           count(product_id) AS n_lines,
           count(product_id) - count(amount) AS n_unpriced,
           (sum(unit_price::DECIMAL(24, 4) * quantity) FILTER (amount IS NOT NULL))::DECIMAL(18, 2)
               AS gross,
           sum(amount)::DECIMAL(18, 2) AS revenue
    FROM order_headers
    LEFT JOIN ({{priced_lines}}) USING (order_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (revenue), (gross - revenue)::DECIMAL(18, 2) AS discount_amount, revenue
FROM totals
