SELECT first(message_id ORDER BY kafka_timestamp, message_id) AS message_id, min(kafka_timestamp) AS kafka_timestamp,
       count(*) AS copies, max(kafka_timestamp) AS last_seen
FROM ${payload_objects}
GROUP BY payload, CASE WHEN payload IS NULL THEN message_id END
