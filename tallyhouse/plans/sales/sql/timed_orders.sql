-- Order headers with their calendar days.
SELECT *,
       order_date::DATE AS order_day,
       shipped_date::DATE AS shipped_day,
       (shipped_date::DATE - order_date::DATE)::INTEGER AS days_to_ship
FROM order_headers
