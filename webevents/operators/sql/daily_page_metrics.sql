SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, page, count(*) AS pageviews,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(coalesce(revenue, 0)) AS revenue
FROM (SELECT *, time_bucket(INTERVAL 1 DAY, event_ts) AS window_start FROM ${archived_events})
GROUP BY window_start, page
