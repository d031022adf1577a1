-- Each message with its payload as JSON text in doc, which is null unless the payload is one complete object.
SELECT * EXCLUDE (body), CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
FROM (
    SELECT message_id, payload, make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp,
           try(decode(payload)) AS body
    FROM topic_messages
)
