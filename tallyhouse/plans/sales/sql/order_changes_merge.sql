WITH versions AS (
    SELECT * FROM order_headers UNION ALL BY NAME SELECT * FROM order_changes
), deciding AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1
)
SELECT order_id, customer_id, order_date, shipped_date, carrier, ship_country, freight,
       change_id AS last_change_id
FROM deciding
WHERE op IS DISTINCT FROM 'D'
