SELECT order_id, customer_id, company_name, o.order_date::DATE AS order_date,
       o.shipped_date::DATE AS shipped_date,
       (o.shipped_date::DATE - o.order_date::DATE)::INTEGER AS days_to_ship,
       'DELAYED' AS shipment_status
FROM ({{order_changes_merge}}) o
JOIN customers USING (customer_id)
WHERE days_to_ship > 7
