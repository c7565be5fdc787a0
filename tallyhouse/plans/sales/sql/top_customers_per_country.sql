SELECT c.country, rank() OVER (PARTITION BY c.country ORDER BY lifetime_order_value DESC) AS rank,
       customer_id, c.company_name, lifetime_order_value, most_recent_order_date
FROM ({{customer_lifetime_value}})
JOIN customers c USING (customer_id)
WHERE lifetime_order_value IS NOT NULL
QUALIFY rank <= 10
