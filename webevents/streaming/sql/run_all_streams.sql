WITH total (result_name, formats, row_count, events, revenue, last_time) AS (
    SELECT 'events_raw', ['parquet'], count(*), count(*), coalesce(sum(revenue), 0), max(event_ts)
    FROM ${normalize_events}
    UNION ALL
    SELECT 'page_metrics', ['parquet', 'csv'], count(*), sum(pageviews), coalesce(sum(revenue), 0), max(window_end)
    FROM ${closed_page_metrics}
    UNION ALL
    SELECT 'geo_metrics', ['parquet', 'csv'], count(*), sum(events), NULL, max(window_end)
    FROM ${stream_geo_metrics}
    UNION ALL
    SELECT 'sessions', ['parquet', 'csv'], count(*), sum(events_in_session), coalesce(sum(session_revenue), 0),
           max(session_end)
    FROM ${closed_sessions}
)
SELECT result_name, unnest(formats) AS file_format, row_count, CAST(coalesce(events, 0) AS BIGINT) AS events, revenue,
       last_time
FROM total
