WITH split AS (
    SELECT file_id, line_text, regexp_extract(
        line_text,
        '^([^,]*),([^,]*),("(?:[^"\\]|\\.)*"|[^",][^,]*|),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*)$',
        ['opens', 'closes', 'page', 'views', 'users', 'sessions', 'purchases', 'revenue']) AS field
    FROM export_lines
    WHERE line_text NOT IN ('', 'window_start,window_end,page,pageviews,unique_users,unique_sessions,purchases,revenue')
), typed AS (
    SELECT file_id, line_text,
           [try_strptime(trim(text, '"'), ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])
            FOR text IN [field.opens, field.closes]] AS times,
           CASE WHEN starts_with(field.page, '"') THEN regexp_replace(field.page[2:-2], '\\(["\\])', '\1', 'g')
                ELSE nullif(field.page, '') END AS page,
           [TRY_CAST(regexp_extract(text, '^"?([+-]?\d+)"?$', 1) AS BIGINT)
            FOR text IN [field.views, field.users, field.sessions, field.purchases]] AS counts,
           TRY_CAST(trim(field.revenue, '"') AS DOUBLE) AS revenue,
           list_count(times) = 2 AND list_count(counts) = 4 AND revenue IS NOT NULL AS sound
    FROM split
)
SELECT file_id, times[1] AS window_start, times[2] AS window_end, page, counts[1] AS pageviews,
       counts[2] AS unique_users, counts[3] AS unique_sessions, counts[4] AS purchases, revenue
FROM typed WHERE sound
UNION ALL BY NAME
SELECT file_id, line_text AS bad_line FROM typed WHERE NOT sound
