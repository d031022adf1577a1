WITH paired AS (
    SELECT user_id, epoch_us(event_ts) AS time,
           time - lag(time) OVER (PARTITION BY user_id ORDER BY event_ts) AS silence
    FROM ${archived_events}
    WHERE user_id IS NOT NULL
), placed AS (
    SELECT *, max(CASE WHEN silence IS NULL OR silence > gap_seconds * 1e6 THEN time END)
                  OVER (PARTITION BY gap_seconds, user_id ORDER BY time) AS start
    FROM (SELECT *, unnest([30, 300, 1800, 3600]) AS gap_seconds FROM paired)
), session AS (
    SELECT gap_seconds, count(*) AS events, (max(time) - start) / 1e6 AS seconds
    FROM placed
    GROUP BY gap_seconds, user_id, start
)
SELECT gap_seconds, count(events) AS sessions, count(*) FILTER (events = 1) AS single_event_sessions,
       max(events) AS max_events, avg(seconds) AS mean_seconds
FROM (SELECT unnest([30, 300, 1800, 3600]) AS gap_seconds) LEFT JOIN session USING (gap_seconds)
GROUP BY gap_seconds
