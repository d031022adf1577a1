SELECT CAST(event_ts AS DATE) AS dt, page, count(*) AS pageviews,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(coalesce(revenue, 0)) AS revenue,
       CASE WHEN bool_and(delivered) THEN 'inserted' WHEN bool_or(delivered) THEN 'updated' ELSE 'unchanged' END
           AS row_state
FROM ${all_events}
GROUP BY dt, page
