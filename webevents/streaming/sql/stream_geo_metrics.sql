WITH event AS (SELECT *, time_bucket(INTERVAL 30 SECOND, event_ts) AS window_start FROM ${normalize_events})
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, country, browser, count(*) AS events
FROM event
GROUP BY window_start, country, browser
HAVING window_end <= (SELECT max(event_ts) - INTERVAL 10 SECOND FROM event)
