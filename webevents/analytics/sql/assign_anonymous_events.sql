WITH event AS ${archived_events},
anonymous AS (SELECT session_id, event_ts, event_type, page FROM event WHERE user_id IS NULL),
nearest AS (
    SELECT session_id, anonymous.event_ts, known.user_id AS assigned_user, known.event_ts AS matched_ts,
           abs(epoch_us(known.event_ts) - epoch_us(anonymous.event_ts)) AS distance
    FROM anonymous JOIN event AS known USING (session_id)
    WHERE session_id <> '' AND known.user_id IS NOT NULL AND distance <= 1800e6
    QUALIFY row_number() OVER (PARTITION BY session_id, anonymous.event_ts
                               ORDER BY distance, matched_ts, assigned_user) = 1
)
SELECT anonymous.*, assigned_user, matched_ts FROM anonymous LEFT JOIN nearest USING (session_id, event_ts)
