WITH session AS (
    SELECT session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end, bool_or(event_type = 'purchase') AS buys
    FROM ${session_events}
    GROUP BY user_id, session_start
)
SELECT minute_ts, count(*) AS open_sessions, count(*) FILTER (buys) AS buying_sessions
FROM (
    SELECT *, unnest(range(date_trunc('minute', session_start), session_end, INTERVAL 1 MINUTE)) AS minute_ts
    FROM session
)
WHERE minute_ts >= session_start
GROUP BY minute_ts
