-- The streamed page metrics, with true visitor counts where the stream estimates them.
WITH event AS (SELECT *, time_bucket(INTERVAL 20 SECOND, event_ts) AS window_start FROM ${normalize_events})
SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end, page, count(*) AS pageviews,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(coalesce(revenue, 0)) AS revenue
FROM event
GROUP BY window_start, page
HAVING window_end <= (SELECT max(event_ts) - INTERVAL 10 SECOND FROM event)
