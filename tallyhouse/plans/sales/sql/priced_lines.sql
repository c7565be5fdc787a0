-- Order lines with their exact revenue.
SELECT *, unit_price::DECIMAL(24, 4) * quantity * (1 - discount) AS amount
FROM order_details
