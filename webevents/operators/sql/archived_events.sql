-- The archive with its times in UTC, whatever the time zone of the connection.
SELECT * REPLACE (make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp,
                  make_timestamp(epoch_us(event_time_ts)) AS event_time_ts,
                  make_timestamp(epoch_us(event_ts)) AS event_ts)
FROM event_archive
