SELECT topic_partition, count(*) AS messages, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       last_offset - first_offset + 1 - count(*) AS skipped_offsets,
       make_timestamp(epoch_us(max(kafka_timestamp))) AS last_record_time
FROM topic_messages
GROUP BY topic_partition
