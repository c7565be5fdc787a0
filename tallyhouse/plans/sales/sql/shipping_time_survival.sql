WITH counts AS (
    SELECT carrier, ship_country,
           (if(is_shipped, shipped_day, DATE '2024-06-30') - order_day)::INTEGER AS days,
           count(*) FILTER (is_shipped) AS n_shipped, count(*) FILTER (NOT is_shipped) AS n_waiting
    FROM (SELECT *, coalesce(shipped_day <= DATE '2024-06-30', false) AS is_shipped
          FROM ({{timed_orders}}))
    WHERE order_day <= DATE '2024-06-30' AND coalesce(days_to_ship, 0) >= 0
    GROUP BY ALL
), risks AS (
    SELECT *, (sum(n_shipped + n_waiting)
               OVER (PARTITION BY carrier, ship_country ORDER BY days DESC))::BIGINT AS n_at_risk
    FROM counts
)
SELECT *, product((n_at_risk - n_shipped) / n_at_risk)
          OVER (PARTITION BY carrier, ship_country ORDER BY days) AS share_unshipped
FROM risks
