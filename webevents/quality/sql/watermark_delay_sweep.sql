WITH event AS (
    SELECT *, time_bucket(INTERVAL 20 SECOND, event_ts) + INTERVAL 20 SECOND AS window_end,
           max(event_ts) OVER (ORDER BY epoch_us(kafka_timestamp)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM ${normalize_events}
), delay AS (SELECT unnest([10, 60, 300, 1800, 3600]) AS delay_seconds)
SELECT delay_seconds, (SELECT count(*) FROM event) AS events, count(message_id) AS late_events,
       count(*) FILTER (event_type = 'purchase') AS late_purchases, coalesce(sum(revenue), 0) AS late_revenue
FROM delay LEFT JOIN event ON window_end <= front - to_seconds(delay_seconds)
GROUP BY delay_seconds
