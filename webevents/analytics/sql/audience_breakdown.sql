SELECT grouping(country) = 0 AS by_country, grouping(device) = 0 AS by_device, grouping(browser) = 0 AS by_browser,
       country, device, browser, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(coalesce(revenue, 0)) AS revenue
FROM event_archive
GROUP BY CUBE (country, device, browser)
HAVING events > 0
