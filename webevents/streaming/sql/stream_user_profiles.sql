SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(coalesce(revenue, 0)) AS revenue,
       last(page ORDER BY event_ts, page) FILTER (page IS NOT NULL) AS last_page
FROM ${normalize_events}
WHERE user_id IS NOT NULL
GROUP BY user_id
