SELECT customer_id, company_name, contact_name,
       sum(amount)::DECIMAL(18, 2) AS lifetime_order_value,
       count(DISTINCT order_id) AS n_orders,
       min(order_date)::DATE AS first_order_date,
       max(order_date)::DATE AS most_recent_order_date
FROM ({{priced_lines}})
JOIN order_headers USING (order_id)
JOIN customers USING (customer_id)
GROUP BY ALL
