SELECT grain, CAST(date_trunc(grain, window_start) AS TIMESTAMP) AS period_start, page, count(*) AS windows,
       CAST(sum(pageviews) AS BIGINT) AS pageviews, CAST(sum(purchases) AS BIGINT) AS purchases,
       sum(revenue) AS revenue, max(pageviews) AS peak_pageviews,
       first(window_start ORDER BY pageviews DESC, window_start) AS peak_window, max(unique_users) AS peak_users
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM ${repair_repeated_results})
GROUP BY grain, period_start, page
