-- For each hourly batch of the surrounding statement's table event: the watermark after it and after the two before.
SELECT *, lag(watermark) OVER (ORDER BY batch_hour) AS one_back,
       lag(watermark, 2) OVER (ORDER BY batch_hour) AS two_back
FROM (
    SELECT batch_hour, row_number() OVER (ORDER BY batch_hour) AS batch_no,
           date_trunc('millisecond', max(max(event_ts)) OVER (ORDER BY batch_hour)) - INTERVAL 10 SECOND AS watermark
    FROM event
    GROUP BY batch_hour
)
