WITH wanted AS (
    SELECT category_name, order_date::DATE AS day, amount, currency, peg
    FROM ({{categorised_lines}})
    JOIN order_headers USING (order_id), ({{tracked_currencies}})
    WHERE order_date IS NOT NULL AND amount IS NOT NULL
)
SELECT category_name, w.currency, fsum(amount::DOUBLE * coalesce(peg, median_rate)) AS revenue,
       count(*) FILTER (coalesce(peg, median_rate) IS NULL) AS n_unconverted
FROM wanted w
ASOF LEFT JOIN ({{market_rates}}) m ON m.currency = w.currency AND day >= rate_date
GROUP BY ALL
