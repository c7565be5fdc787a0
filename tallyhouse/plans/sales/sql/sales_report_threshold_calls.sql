SELECT threshold, order_id, customer_id, company_name, order_day AS order_date,
       shipped_day AS shipped_date, days_to_ship, 'DELAYED' AS shipment_status
FROM ({{timed_orders}})
JOIN customers USING (customer_id)
JOIN (VALUES (7), (10), (-5), (NULL)) calls(threshold) ON days_to_ship > threshold
