WITH event AS ${normalize_events},
cart AS (
    SELECT DISTINCT user_id, event_ts AS cart_ts, event_ts + INTERVAL 30 MINUTE AS deadline
    FROM event
    WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL
), purchase AS (SELECT user_id, event_ts FROM event WHERE event_type = 'purchase')
SELECT cart.user_id, cart_ts, min(purchase.event_ts) AS purchase_ts, purchase_ts IS NULL AS abandoned
FROM cart LEFT JOIN purchase ON purchase.user_id = cart.user_id AND purchase.event_ts BETWEEN cart_ts AND deadline
WHERE deadline < (SELECT date_trunc('millisecond', max(event_ts)) - INTERVAL 10 SECOND FROM event)
GROUP BY cart.user_id, cart_ts
