WITH event AS ${session_events},
favourite AS (
    SELECT user_id, first(device ORDER BY uses DESC, device) AS main_device
    FROM (SELECT user_id, device, count(*) AS uses FROM event WHERE device IS NOT NULL GROUP BY ALL)
    GROUP BY user_id
), total AS (
    SELECT user_id, count(DISTINCT session_start) AS sessions, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           CAST(coalesce(sum(TRY_CAST(round(revenue * 100) AS BIGINT)), 0) AS BIGINT) AS revenue_cents
    FROM event
    GROUP BY user_id
)
SELECT total.*, rank() OVER (ORDER BY revenue_cents DESC) AS revenue_rank, main_device
FROM total LEFT JOIN favourite USING (user_id)
