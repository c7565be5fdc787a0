WITH RECURSIVE rates AS MATERIALIZED ({{published_moves}}), walk AS (
    SELECT feed_id, currency, place, rate_date, rate,
           rate_date AS anchor_date, rate AS anchor_rate, 0::DOUBLE AS pct_change
    FROM rates
    WHERE place = 1
    UNION ALL
    SELECT r.feed_id, r.currency, r.place, r.rate_date, r.rate,
           if(abs(w.pct_change) > 0.5, w.rate_date, w.anchor_date),
           if(abs(w.pct_change) > 0.5, w.rate, w.anchor_rate) AS anchor,
           (r.rate - anchor) / anchor * 100
    FROM walk w
    JOIN rates r ON r.feed_id = w.feed_id AND r.currency = w.currency AND r.place = w.place + 1
)
SELECT feed_id, currency, rate_date,
       row_number() OVER (PARTITION BY feed_id, currency ORDER BY rate_date) AS alert_no,
       rate, anchor_date, anchor_rate, pct_change
FROM walk
WHERE abs(pct_change) > 0.5
