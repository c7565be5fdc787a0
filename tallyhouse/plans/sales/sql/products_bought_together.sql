WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM order_details)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
       a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM order_details) / (a.n * b.n) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 5
