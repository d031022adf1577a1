WITH RECURSIVE cookie AS (SELECT DISTINCT user_id, session_id FROM event_archive WHERE user_id <> ''),
link AS (
    SELECT DISTINCT one.user_id, other.user_id AS linked
    FROM cookie AS one JOIN cookie AS other USING (session_id)
    WHERE session_id <> ''
), reach AS (
    SELECT user_id, user_id AS reached FROM cookie
    UNION
    SELECT reach.user_id, linked FROM reach JOIN link ON link.user_id = reached
)
SELECT user_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY user_id
