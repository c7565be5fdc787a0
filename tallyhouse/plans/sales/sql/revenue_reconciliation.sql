SELECT CASE WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN p.category_id IS NULL THEN 'no_category'
            WHEN g.category_id IS NULL THEN 'unknown_category'
            ELSE 'ok' END AS product_link,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order'
            WHEN o.customer_id IS NULL THEN 'no_customer'
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            ELSE 'ok' END AS customer_link,
       count(*) AS n_lines,
       count(*) - count(amount) AS n_unpriced,
       sum(amount)::DECIMAL(18, 2) AS revenue
FROM ({{priced_lines}}) l
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN categories g ON g.category_id = p.category_id
LEFT JOIN order_headers o ON o.order_id = l.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
GROUP BY ALL
