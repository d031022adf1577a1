WITH event AS (SELECT * FROM ${normalize_events} WHERE kafka_timestamp >= TIMESTAMP '2025-03-10 22:00:00'),
visit AS (SELECT * FROM event WHERE user_id IS NOT NULL),
windowed AS (
    SELECT 'page_metrics' AS result_name, time_bucket(INTERVAL 1 MINUTE, event_ts) AS opens,
           opens + INTERVAL 1 MINUTE AS closes, count(*) AS events, sum(coalesce(revenue, 0)) AS revenue
    FROM event GROUP BY opens, page
    UNION ALL
    SELECT 'geo_metrics', time_bucket(INTERVAL 5 MINUTE, event_ts) AS opens, opens + INTERVAL 5 MINUTE, count(*), NULL
    FROM event GROUP BY opens, country, browser
), closed AS (
    SELECT * FROM windowed WHERE closes <= (SELECT max(event_ts) - INTERVAL 5 MINUTE FROM event)
    UNION ALL
    SELECT 'sessions', session_start, session_end, events_in_session, session_revenue FROM ${sessions_of_visits}
    WHERE session_end <= (SELECT date_trunc('millisecond', max(event_ts)) - INTERVAL 5 MINUTE FROM visit)
)
SELECT result_name, unnest(['parquet', 'csv']) AS file_format, CAST(opens AS DATE) AS dt, count(*) AS row_count,
       CAST(sum(events) AS BIGINT) AS events, sum(revenue) AS revenue, max(closes) AS last_time
FROM closed
GROUP BY result_name, dt
