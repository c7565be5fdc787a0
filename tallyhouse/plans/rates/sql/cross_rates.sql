WITH quoted AS (
    SELECT feed_id, currency, arg_max(rate, rate_date) AS today,
           arg_max(rate, rate_date) FILTER (rate_date < DATE '2024-06-12') AS yesterday
    FROM ({{positive_rates}})
    WHERE rate_date <= DATE '2024-06-12'
    GROUP BY ALL
    HAVING yesterday IS NOT NULL
), tracked AS ({{tracked_currencies}}), per_dollar AS (
    SELECT quoted.* FROM quoted JOIN tracked USING (currency) WHERE peg IS NULL
    UNION ALL
    SELECT DISTINCT feed_id, tracked.currency, peg, peg FROM quoted JOIN tracked ON peg IS NOT NULL
), paired AS (
    SELECT c.feed_id, b.currency AS base_currency, c.currency,
           c.today / b.today AS today, c.yesterday / b.yesterday AS yesterday
    FROM per_dollar c
    JOIN per_dollar b ON b.feed_id = c.feed_id AND b.currency <> c.currency
)
SELECT *, {{change_and_flag}} FROM paired
