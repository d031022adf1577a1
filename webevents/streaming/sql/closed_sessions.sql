-- The streamed sessions, with the true number of pages where the stream estimates it.
WITH visit AS (SELECT * FROM ${normalize_events} WHERE user_id IS NOT NULL)
SELECT * FROM ${sessions_of_visits}
WHERE session_end <= (SELECT date_trunc('millisecond', max(event_ts)) - INTERVAL 10 SECOND FROM visit)
