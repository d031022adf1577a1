WITH view AS (
    SELECT DISTINCT user_id, event_ts, page, nullif(epoch_us(until) - epoch_us(event_ts), 0) / 1e6 AS seconds
    FROM (
        SELECT *, event_type = 'page_view' AND page IS NOT NULL AS is_view,
               coalesce(min(event_ts) FILTER (is_view) OVER later, max(event_ts) OVER session) AS until
        FROM ${session_events}
        WINDOW session AS (PARTITION BY user_id, session_start),
               later AS (session ORDER BY epoch_us(event_ts) RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    )
    WHERE is_view
)
SELECT page, count(*) AS views, count(seconds) AS timed_views, coalesce(sum(seconds), 0) AS total_seconds,
       list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) + 1) // 2] AS median_seconds
FROM view
GROUP BY page
