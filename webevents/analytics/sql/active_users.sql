WITH active AS (
    SELECT *, day = min(day) OVER (PARTITION BY user_id) AS is_first
    FROM (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS day FROM ${archived_events} WHERE user_id IS NOT NULL)
)
SELECT dt, count(*) FILTER (day = dt) AS daily_users, count(DISTINCT user_id) FILTER (day > dt - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, count(*) FILTER (day = dt AND is_first) AS new_users
FROM (SELECT DISTINCT day AS dt FROM active) JOIN active ON day BETWEEN dt - 27 AND dt
GROUP BY dt
