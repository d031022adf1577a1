SELECT campaign, referrer, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(coalesce(revenue, 0)) AS revenue, max(event_ts) AS last_event_ts
FROM ${normalize_events}
GROUP BY campaign, referrer
