SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users, sum(coalesce(value, 0)) AS total_value, max(value) AS max_value
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, ts) AS window_start FROM events WHERE ts IS NOT NULL)
GROUP BY window_start, event_type
