WITH closes AS (
    SELECT user_id, ts::DATE AS day, value
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY user_id, day
                               ORDER BY ts DESC, event_id DESC, value DESC) = 1
), paired AS (
    SELECT t.user_id, t.day AS report_date, y.day AS yesterday_date,
           t.value AS today, y.value AS yesterday
    FROM closes t
    ASOF JOIN closes y ON y.user_id = t.user_id AND t.day > y.day
)
SELECT *, {{change_and_flag}} FROM paired
