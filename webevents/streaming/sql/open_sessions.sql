-- The sessions that a stream still holds at its end, with the true number of pages where the stream estimates it.
WITH visit AS (SELECT * FROM ${normalize_events} WHERE user_id IS NOT NULL)
SELECT *
FROM ${sessions_of_visits}, (SELECT date_trunc('millisecond', max(event_ts)) - INTERVAL 10 SECOND AS watermark FROM visit)
WHERE session_end > watermark
