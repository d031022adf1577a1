WITH split AS (
    SELECT *, regexp_extract(
        event_time,
        '\A(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)?\z',
        ['clock', 'fraction', 'sign', 'hours', 'minutes']) AS part
    FROM ${parse_events}
), zoned AS (
    SELECT *, CAST('0' || part.hours AS BIGINT) * 60 + CAST('0' || part.minutes AS BIGINT) AS zone_minutes
    FROM split
), timed AS (
    SELECT * EXCLUDE (part, zone_minutes),
           CASE WHEN zone_minutes <= 18 * 60 AND part.clock >= '0001' THEN
               TRY_CAST(part.clock AS TIMESTAMP)
               + to_microseconds(CAST(rpad(part.fraction, 6, '0') AS BIGINT))
               + to_minutes(CASE part.sign WHEN '-' THEN zone_minutes ELSE -zone_minutes END)
           END AS event_time_ts
    FROM zoned
)
SELECT * REPLACE (coalesce(event_type, 'page_view') AS event_type),
       coalesce(event_time_ts, kafka_timestamp) AS event_ts
FROM timed
