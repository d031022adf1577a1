WITH active AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (
        SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week
        FROM ${archived_events}
        WHERE user_id IS NOT NULL
    )
), cohort AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM active JOIN cohort USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
