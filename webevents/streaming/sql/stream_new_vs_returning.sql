WITH event AS (
    SELECT *, date_trunc('minute', event_ts) AS window_start,
           CASE WHEN user_id IS NULL THEN 'anonymous'
                WHEN user_id IN (SELECT user_id FROM event_archive) THEN 'returning'
                ELSE 'new' END AS visitor_kind
    FROM ${normalize_events}
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, visitor_kind, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(coalesce(revenue, 0)) AS revenue
FROM event
GROUP BY window_start, visitor_kind
HAVING window_end <= (SELECT max(event_ts) - INTERVAL 10 SECOND FROM event)
