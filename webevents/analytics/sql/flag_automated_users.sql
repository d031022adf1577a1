SELECT user_id, count(*) AS events, max(rate) AS peak_per_minute,
       max(epoch_us(event_ts) - epoch_us(session_start)) / 1e6 AS longest_session_seconds,
       peak_per_minute >= 30 AS too_fast, longest_session_seconds >= 14400 AS too_long
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_ts)
                             RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS rate
    FROM ${session_events}
)
GROUP BY user_id
HAVING too_fast OR too_long
