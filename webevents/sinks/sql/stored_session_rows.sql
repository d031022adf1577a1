-- The stored sessions with their times in UTC, whatever the time zone of the connection.
SELECT * REPLACE (make_timestamp(epoch_us(session_start)) AS session_start,
                  make_timestamp(epoch_us(session_end)) AS session_end)
FROM stored_sessions
