WITH session AS (
    SELECT first(page ORDER BY event_ts, page NULLS FIRST) AS landing_page,
           last(page ORDER BY event_ts, page NULLS FIRST) AS exit_page, count(*) AS events,
           bool_or(event_type = 'purchase') AS buys, sum(coalesce(revenue, 0)) AS revenue
    FROM ${session_events}
    GROUP BY user_id, session_start
)
SELECT page, count(events) AS landings, count(*) - count(events) AS exits, count(*) FILTER (events = 1) AS bounces,
       count(*) FILTER (buys) AS converted, coalesce(sum(revenue), 0) AS revenue
FROM (SELECT landing_page AS page, * FROM session UNION ALL BY NAME SELECT exit_page AS page FROM session)
GROUP BY page
