WITH path AS (
    SELECT list(page ORDER BY event_ts DESC, page DESC) AS pages
    FROM ${page_trails}
    WHERE buys AND page IS DISTINCT FROM next_page
    GROUP BY user_id, session_start
), counted AS (
    SELECT pages[3] AS page_1, pages[2] AS page_2, pages[1] AS page_3, count(*) AS sessions FROM path GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, page_1 NULLS FIRST, page_2 NULLS FIRST, page_3) AS INTEGER)
           AS place, *
FROM counted
QUALIFY place <= 100
