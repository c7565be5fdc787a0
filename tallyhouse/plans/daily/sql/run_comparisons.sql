-- Every tracked currency of every complete run, unrounded. A missing rate is null.
WITH entries AS ({{rate_documents_decode}}), paired AS (
    SELECT r.feed_id, r.run_date, c.ord, c.currency,
           coalesce(peg, t.rate) AS today, coalesce(peg, y.rate) AS yesterday
    FROM ({{settled_runs}}) r
    JOIN ({{tracked_currencies}}) c ON today_ok AND yesterday_ok
    LEFT JOIN entries t ON t.response_id = today_id AND t.currency = c.currency
    LEFT JOIN entries y ON y.response_id = yesterday_id AND y.currency = c.currency
)
SELECT *, {{change_and_flag}} FROM paired
