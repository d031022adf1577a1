-- Each archived event of a user, with the start of its session.
WITH visit AS (SELECT * FROM ${archived_events} WHERE user_id IS NOT NULL)
SELECT * FROM ${visits_with_session}
