SELECT topic_partition, topic_offset + 1 AS first_missing, lead(topic_offset) OVER in_order - 1 AS last_missing,
       last_missing - topic_offset AS missing, make_timestamp(epoch_us(kafka_timestamp)) AS time_before,
       lead(time_before) OVER in_order AS time_after
FROM topic_messages
WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset, kafka_timestamp)
QUALIFY missing > 0
