-- Each row of visit, a table of identified events that the surrounding statement defines, with its session's start.
SELECT * EXCLUDE (previous_ts),
       max(CASE WHEN previous_ts IS NULL OR event_ts > previous_ts + INTERVAL 30 MINUTE THEN event_ts END)
           OVER (PARTITION BY user_id ORDER BY event_ts) AS session_start
FROM (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS previous_ts FROM visit)
