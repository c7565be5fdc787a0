WITH routes AS (
    SELECT carrier, ship_country, list(days_to_ship ORDER BY days_to_ship) AS sorted
    FROM ({{timed_orders}})
    WHERE days_to_ship IS NOT NULL
    GROUP BY ALL
)
SELECT carrier, ship_country, percentile, len(sorted) AS n_orders,
       sorted[(len(sorted) * percentile + 99) // 100] AS days
FROM (SELECT *, unnest([50, 90, 99]) AS percentile FROM routes)
