WITH event AS (
    SELECT *, event_ts > kafka_timestamp + INTERVAL 5 MINUTE AS ahead,
           CASE WHEN ahead THEN kafka_timestamp ELSE event_ts END AS trusted,
           time_bucket(INTERVAL 5 MINUTE, trusted) AS window_start
    FROM ${archived_events}
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, country, browser, count(*) AS events,
       count(*) FILTER (ahead) AS corrected
FROM event
GROUP BY window_start, country, browser
HAVING window_end <= (SELECT max(trusted) - INTERVAL 5 MINUTE FROM event)
