WITH paired AS (
    SELECT *, lag(ts) OVER (PARTITION BY user_id, event_type ORDER BY ts) AS previous_ts
    FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
), placed AS (
    SELECT *, max(CASE WHEN previous_ts IS NULL OR ts > previous_ts + INTERVAL 6 HOUR THEN ts END)
                  OVER (PARTITION BY user_id, event_type ORDER BY ts) AS session_start
    FROM paired
)
SELECT user_id, event_type, session_start, max(ts) + INTERVAL 6 HOUR AS session_end, count(*) AS events,
       sum(coalesce(value, 0)) AS total_value
FROM placed
GROUP BY user_id, event_type, session_start
