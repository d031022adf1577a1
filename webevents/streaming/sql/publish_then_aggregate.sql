WITH event AS (
    SELECT *, coalesce(make_timestamp(epoch_us(event_time)), TIMESTAMP '2025-03-11 05:00:00') AS event_ts,
           time_bucket(INTERVAL 20 SECOND, event_ts) AS window_start
    FROM outbox_events
)
SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end, page, count(*) AS pageviews,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(coalesce(revenue, 0)) AS revenue
FROM event
GROUP BY window_start, page
HAVING window_end <= (SELECT max(event_ts) - INTERVAL 10 SECOND FROM event)
