WITH steps AS (
    SELECT *, if(op IS DISTINCT FROM 'D',
                 to_json((customer_id, order_date, shipped_date, carrier, ship_country, freight))::VARCHAR,
                 NULL) AS state
    FROM (SELECT * FROM order_headers UNION ALL BY NAME SELECT DISTINCT * FROM order_changes)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
)
SELECT order_id, count(state) OVER in_order AS version,
       customer_id, order_date, shipped_date, carrier, ship_country, freight,
       change_id, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM steps
WINDOW in_order AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
QUALIFY state IS NOT NULL
