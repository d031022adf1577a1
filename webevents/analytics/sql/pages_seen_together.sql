WITH event AS ${session_events},
held AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS sessions
    FROM (SELECT DISTINCT user_id, session_start, page FROM event WHERE starts_with(page, '/product/'))
)
SELECT one.page,
       CAST(row_number() OVER (PARTITION BY one.page ORDER BY count(*) DESC, other.page) AS INTEGER) AS place,
       other.page AS other_page, count(*) AS shared_sessions,
       count(*) * (SELECT count(DISTINCT (user_id, session_start)) FROM event) / (one.sessions * other.sessions) AS lift
FROM held AS one JOIN held AS other USING (user_id, session_start)
WHERE one.page <> other.page
GROUP BY one.page, other.page, one.sessions, other.sessions
QUALIFY place <= 10
