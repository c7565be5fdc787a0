WITH compared AS (
    SELECT *, median(unit_price::DECIMAL(13, 5)) OVER (PARTITION BY product_id) AS usual_price
    FROM order_details
    WHERE unit_price > 0
)
SELECT order_id, product_id, unit_price, quantity, discount, usual_price,
       ((unit_price - usual_price)::DECIMAL(24, 5) * quantity * (1 - discount))::DECIMAL(24, 2)
           AS excess_revenue
FROM compared
WHERE unit_price > 5 * usual_price OR 5 * unit_price < usual_price
