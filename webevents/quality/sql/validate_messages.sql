SELECT message_id, CASE
    WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'no_payload'
    WHEN doc IS NULL THEN 'not_an_object'
    WHEN event_time_ts IS NULL THEN 'bad_time'
    WHEN event_type NOT IN ('page_view', 'click', 'add_to_cart', 'purchase') THEN 'unknown_type'
    WHEN page IS NULL OR page = '' THEN 'no_page'
    WHEN event_type = 'purchase' AND (revenue IS NULL OR NOT isfinite(revenue) OR revenue <= 0) THEN 'bad_revenue'
    WHEN event_type <> 'purchase' AND revenue IS NOT NULL THEN 'bad_revenue'
    WHEN latency_ms < 0 THEN 'bad_latency'
    ELSE 'ok' END AS verdict
FROM ${normalize_events} JOIN ${payload_objects} USING (message_id)
