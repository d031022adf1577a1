-- The archive together with the recorded topic, whose events are marked as delivered.
SELECT *, false AS delivered FROM ${archived_events}
UNION ALL BY NAME
SELECT * EXCLUDE (message_id), true AS delivered FROM ${normalize_events}
