WITH viewed AS (
    SELECT *, min(event_ts) FILTER (event_type = 'page_view') OVER (PARTITION BY user_id, session_start) AS view_ts
    FROM ${session_events}
), carted AS (
    SELECT *, min(event_ts) FILTER (event_type = 'add_to_cart' AND event_ts >= view_ts)
                  OVER (PARTITION BY user_id, session_start) AS cart_ts
    FROM viewed
), session AS (
    SELECT session_start, view_ts, cart_ts,
           min(event_ts) FILTER (event_type = 'purchase' AND event_ts >= cart_ts) AS purchase_ts
    FROM carted
    GROUP BY user_id, session_start, view_ts, cart_ts
)
SELECT CAST(session_start AS DATE) AS dt, count(*) AS sessions, count(view_ts) AS viewed, count(cart_ts) AS carted,
       count(purchase_ts) AS purchased,
       avg((epoch_us(purchase_ts) - epoch_us(view_ts)) / 1e6) AS mean_seconds_to_purchase
FROM session
GROUP BY dt
