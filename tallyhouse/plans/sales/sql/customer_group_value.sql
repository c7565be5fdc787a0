WITH RECURSIVE traits AS (
    SELECT customer_id, 'name' AS kind, lower(trim(company_name, ' ')) AS trait FROM customers
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM customers
), spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY kind, trait) AS b
    FROM traits
    WHERE trait <> ''
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
), members AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL
), totals AS (
    SELECT group_id, count(DISTINCT customer_id) AS n_accounts,
           sum(amount)::DECIMAL(18, 2) AS group_value
    FROM members
    LEFT JOIN order_headers USING (customer_id)
    LEFT JOIN ({{priced_lines}}) USING (order_id)
    GROUP BY ALL
)
SELECT customer_id, group_id, n_accounts, group_value
FROM members
JOIN totals USING (group_id)
