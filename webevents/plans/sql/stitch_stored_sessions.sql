WITH piece AS (
    SELECT * FROM ${stored_session_rows}
    QUALIFY row_number() OVER (PARTITION BY user_id, session_start ORDER BY run_id DESC, batch_id DESC,
                               session_end DESC, events_in_session DESC, session_revenue DESC) = 1
), marked AS (
    SELECT *, session_start > max(session_end) OVER (PARTITION BY user_id ORDER BY session_start
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM piece
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY session_start) AS number FROM marked
)
SELECT user_id, min(session_start) AS session_start, max(session_end) AS session_end,
       CAST(sum(events_in_session) AS BIGINT) AS events_in_session, sum(session_revenue) AS session_revenue,
       count(*) AS pieces
FROM numbered
GROUP BY user_id, number
