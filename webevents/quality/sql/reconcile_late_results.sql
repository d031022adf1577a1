WITH written AS (
    SELECT window_start, CAST(sum(events) AS BIGINT) AS events FROM ${stream_late_events} GROUP BY window_start
), archived AS (
    SELECT time_bucket(INTERVAL 30 SECOND, event_ts) AS window_start, count(*) AS events
    FROM ${normalize_events}
    GROUP BY window_start
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, archived.events AS archived_events,
       coalesce(written.events, 0) AS written_events, archived_events - written_events AS missed_events
FROM archived LEFT JOIN written USING (window_start)
WHERE missed_events <> 0 AND window_start <= (SELECT max(window_start) FROM written)
