WITH counted AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, country, count(*) AS events
    FROM ${archived_events}
    GROUP BY ALL
), compared AS (
    SELECT *, CAST(sum(events) OVER (PARTITION BY country ORDER BY window_start RANGE INTERVAL 1 HOUR PRECEDING)
                   - events AS BIGINT) AS previous_hour_events
    FROM counted
)
SELECT *, 12 * events / nullif(previous_hour_events, 0) AS factor
FROM compared
WHERE events >= 10 AND 3 * events > previous_hour_events
