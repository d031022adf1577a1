WITH event AS (
    SELECT *, date_trunc('hour', kafka_timestamp) AS batch_hour,
           time_bucket(INTERVAL 30 SECOND, event_ts) + INTERVAL 30 SECOND AS window_end
    FROM ${normalize_events}
)
SELECT batch_hour, count(*) AS messages, max(event_ts) AS max_event_ts, watermark,
       count(*) FILTER (event_ts < one_back) AS behind, count(*) FILTER (window_end <= two_back) AS dropped,
       coalesce(sum(revenue) FILTER (window_end <= two_back), 0) AS dropped_revenue
FROM event JOIN ${hourly_watermarks} USING (batch_hour)
GROUP BY batch_hour, watermark
