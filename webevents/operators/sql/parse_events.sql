SELECT message_id,
       doc ->> 'event_time' AS event_time, doc ->> 'user_id' AS user_id, doc ->> 'session_id' AS session_id,
       doc ->> 'event_type' AS event_type, doc ->> 'page' AS page, doc ->> 'referrer' AS referrer,
       doc ->> 'device' AS device, doc ->> 'browser' AS browser, doc ->> 'country' AS country,
       doc ->> 'campaign' AS campaign,
       CASE WHEN json_type(doc, 'latency_ms') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> 'latency_ms' AS BIGINT) END AS latency_ms,
       CASE WHEN json_type(doc, 'revenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (doc ->> 'revenue') = 'NaN'
            THEN TRY_CAST(doc ->> 'revenue' AS DOUBLE) END AS revenue,
       kafka_timestamp
FROM ${payload_objects}
