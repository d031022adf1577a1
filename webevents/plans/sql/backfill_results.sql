WITH windowed AS (
    SELECT CAST(event_ts AS DATE) AS dt, count(DISTINCT (date_trunc('minute', event_ts), page)) AS page_rows,
           count(DISTINCT (time_bucket(INTERVAL 5 MINUTE, event_ts), country, browser)) AS geo_rows,
           count(*) AS events, sum(coalesce(revenue, 0)) AS revenue
    FROM ${archived_events}
    GROUP BY dt
), visited AS (
    SELECT CAST(session_start AS DATE) AS dt, count(*) AS sessions, sum(events_in_session) AS events,
           sum(session_revenue) AS revenue
    FROM ${user_sessions}
    GROUP BY dt
)
SELECT dt, page_rows, geo_rows, coalesce(sessions, 0) AS session_rows, windowed.events AS pageviews,
       windowed.events AS geo_events, CAST(coalesce(visited.events, 0) AS BIGINT) AS session_events,
       windowed.revenue AS page_revenue, coalesce(visited.revenue, 0) AS session_revenue
FROM windowed LEFT JOIN visited USING (dt)
