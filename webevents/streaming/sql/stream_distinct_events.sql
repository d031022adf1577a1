SELECT DISTINCT * EXCLUDE (message_id, kafka_timestamp, event_time_ts) FROM ${normalize_events}
