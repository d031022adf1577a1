SELECT user_id, event_ts, event_type, page, session_start,
       dense_rank() OVER (PARTITION BY user_id ORDER BY session_start) AS session_no, rank() OVER in_session AS step_no,
       (epoch_us(event_ts) - max(epoch_us(event_ts))
            OVER (in_session RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6 AS seconds_since_previous
FROM ${session_events}
WINDOW in_session AS (PARTITION BY user_id, session_start ORDER BY epoch_us(event_ts))
UNION ALL BY NAME
SELECT user_id, event_ts, event_type, page FROM ${archived_events} WHERE user_id IS NULL
