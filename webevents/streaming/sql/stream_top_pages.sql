WITH event AS (SELECT *, date_trunc('minute', event_ts) AS window_start FROM ${normalize_events}),
counted AS (
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, page, count(*) AS pageviews,
           count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
    FROM event
    GROUP BY window_start, page
)
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY pageviews DESC, page) AS INTEGER) AS place,
       page, pageviews, share
FROM counted
WHERE page IS NOT NULL AND window_end <= (SELECT max(event_ts) - INTERVAL 10 SECOND FROM event)
QUALIFY place <= 5
