-- The sessions in visit, a table of identified events that the surrounding statement defines.
SELECT user_id, session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS events_in_session,
       count(DISTINCT page) AS distinct_pages, sum(coalesce(revenue, 0)) AS session_revenue
FROM ${visits_with_session}
GROUP BY user_id, session_start
