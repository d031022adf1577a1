SELECT * EXCLUDE (message_id) FROM ${normalize_events}
