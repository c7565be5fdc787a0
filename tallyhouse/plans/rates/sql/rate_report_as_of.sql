WITH rates AS ({{finite_rates}}), wanted AS (
    SELECT *, DATE '2024-04-02' AS day
    FROM (SELECT DISTINCT feed_id FROM rates WHERE rate_date < DATE '2024-04-02'),
         ({{tracked_currencies}})
), paired AS (
    SELECT w.feed_id, ord, w.currency,
           if(peg IS NULL, t.rate_date, NULL) AS today_date,
           if(peg IS NULL, y.rate_date, NULL) AS yesterday_date,
           coalesce(peg, t.rate) AS today, coalesce(peg, y.rate) AS yesterday
    FROM wanted w
    ASOF LEFT JOIN rates t
      ON t.feed_id = w.feed_id AND t.currency = w.currency AND day >= t.rate_date
    ASOF LEFT JOIN rates y
      ON y.feed_id = w.feed_id AND y.currency = w.currency AND day > y.rate_date
)
SELECT feed_id, ord, currency, today_date, yesterday_date, {{published_figures}}
FROM (SELECT *, {{change_and_flag}} FROM paired WHERE yesterday IS NOT NULL)
