SELECT order_id, customer_id, company_name, order_day AS order_date,
       (DATE '2024-06-14' - order_day)::INTEGER AS days_open,
       sum(amount)::DECIMAL(18, 2) AS order_value
FROM ({{timed_orders}})
JOIN customers USING (customer_id)
LEFT JOIN ({{priced_lines}}) USING (order_id)
WHERE DATE '2024-06-14' - order_day > 7 AND (shipped_day IS NULL OR shipped_day > DATE '2024-06-14')
GROUP BY ALL
