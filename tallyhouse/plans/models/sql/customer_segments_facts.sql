-- The three measures by which customers are segmented.
SELECT customer_id, (DATE '2024-07-01' - max(order_day))::INTEGER AS recency_days,
       count(DISTINCT order_id) AS n_orders, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS value
FROM ({{priced_lines}})
JOIN ({{timed_orders}}) USING (order_id)
JOIN customers USING (customer_id)
WHERE order_day < DATE '2024-07-01'
GROUP BY ALL
