SELECT order_id, customer_id, company_name, order_day AS order_date, shipped_day AS shipped_date,
       days_to_ship, 'DELAYED' AS shipment_status
FROM ({{timed_orders}})
JOIN customers USING (customer_id)
WHERE days_to_ship > 7
ORDER BY days_to_ship DESC, order_id
