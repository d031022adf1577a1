WITH event AS (
    SELECT *, date_trunc('minute', event_ts) - to_minutes(unnest(range(5))) AS window_start FROM ${normalize_events}
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, page, count(*) AS pageviews,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(coalesce(revenue, 0)) AS revenue
FROM event
GROUP BY window_start, page
HAVING window_end <= (SELECT max(event_ts) - INTERVAL 10 SECOND FROM event)
