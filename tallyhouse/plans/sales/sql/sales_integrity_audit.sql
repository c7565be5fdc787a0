SELECT 'line_unknown_order' AS rule, count(*) AS n_checked,
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_headers)) AS n_failed
FROM order_details
UNION ALL
SELECT 'line_unknown_product', count(*),
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM products))
FROM order_details
UNION ALL
SELECT 'line_unpriced', count(*), count(*) - count(amount) FROM ({{priced_lines}})
UNION ALL
SELECT 'line_out_of_range', count(*),
       count(*) FILTER (unit_price < 0 OR quantity < 1 OR discount < 0 OR discount > 1)
FROM order_details
UNION ALL
SELECT 'line_repeated', count(*), count(*) - count(DISTINCT (order_id, product_id))
FROM order_details
UNION ALL
SELECT 'order_without_customer', count(*),
       count(*) - count(*) FILTER (customer_id IN (SELECT customer_id FROM customers))
FROM order_headers
UNION ALL
SELECT 'order_without_date', count(*), count(*) - count(order_date) FROM order_headers
UNION ALL
SELECT 'order_without_lines', count(*),
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_details))
FROM order_headers
UNION ALL
SELECT 'order_shipped_early', count(*), count(*) FILTER (days_to_ship < 0) FROM ({{timed_orders}})
UNION ALL
SELECT 'product_without_category', count(*),
       count(*) - count(*) FILTER (category_id IN (SELECT category_id FROM categories))
FROM products
UNION ALL
SELECT 'category_name_shared', count(*), count(*) FILTER (holders > 1)
FROM (SELECT count(category_name) OVER (PARTITION BY category_name) AS holders FROM categories)
