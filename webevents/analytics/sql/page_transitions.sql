SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM (
    SELECT page AS from_page, lead(page) OVER (PARTITION BY user_id, session_start ORDER BY event_ts, page) AS to_page
    FROM ${session_events}
    WHERE event_type = 'page_view' AND page IS NOT NULL
)
WHERE from_page <> to_page
GROUP BY from_page, to_page
