SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, country, browser, count(*) AS events
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start FROM ${archived_events})
GROUP BY window_start, country, browser
