WITH visit AS (SELECT * FROM ${archived_events} WHERE user_id IS NOT NULL)
SELECT * FROM ${sessions_of_visits}
