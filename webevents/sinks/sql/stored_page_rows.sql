-- The stored page metrics with their times in UTC, whatever the time zone of the connection.
SELECT * REPLACE (make_timestamp(epoch_us(window_start)) AS window_start,
                  make_timestamp(epoch_us(window_end)) AS window_end)
FROM stored_page_metrics
