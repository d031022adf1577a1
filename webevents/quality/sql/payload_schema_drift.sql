SELECT entry.key AS field_name,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type,
       entry.key IN ('event_time', 'user_id', 'session_id', 'event_type', 'page', 'referrer', 'device', 'browser',
                     'country', 'campaign', 'latency_ms', 'revenue') AS in_schema,
       count(*) AS messages, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM ${payload_objects} AS message, LATERAL json_each(message.doc) AS entry
GROUP BY ALL
