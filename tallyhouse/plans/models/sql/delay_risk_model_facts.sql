-- The orders that are scored, and their true outcome.
SELECT order_id, days_to_ship > 7 AS delayed
FROM ({{timed_orders}})
WHERE order_day >= DATE '2024-04-01'
