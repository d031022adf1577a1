WITH event AS ${archived_events},
touch AS (SELECT user_id, event_ts, campaign FROM event WHERE campaign NOT IN ('', 'none')),
purchase AS (
    SELECT user_id, event_ts, count(*) AS purchases, sum(coalesce(revenue, 0)) AS revenue
    FROM event WHERE event_type = 'purchase' GROUP BY ALL
), credited AS (
    SELECT purchases, revenue, unnest(['first_touch', 'last_touch']) AS credit_rule,
           unnest([first(campaign ORDER BY touch.event_ts, campaign),
                   first(campaign ORDER BY touch.event_ts DESC, campaign)]) AS campaign
    FROM purchase LEFT JOIN touch ON touch.user_id = purchase.user_id
        AND touch.event_ts BETWEEN purchase.event_ts - INTERVAL 168 HOUR AND purchase.event_ts
    GROUP BY purchase.user_id, purchase.event_ts, purchases, revenue
)
SELECT credit_rule, campaign, CAST(sum(purchases) AS BIGINT) AS purchases, sum(revenue) AS revenue
FROM credited
GROUP BY credit_rule, campaign
