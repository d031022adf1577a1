-- The page views of each session up to its first purchase, each with the page that follows it.
SELECT user_id, session_start, event_ts, page, purchase_ts IS NOT NULL AS buys,
       lead(page) OVER (PARTITION BY user_id, session_start ORDER BY event_ts, page) AS next_page
FROM (
    SELECT *, min(event_ts) FILTER (event_type = 'purchase') OVER (PARTITION BY user_id, session_start) AS purchase_ts
    FROM ${session_events}
)
WHERE event_type = 'page_view' AND page IS NOT NULL AND (purchase_ts IS NULL OR event_ts <= purchase_ts)
