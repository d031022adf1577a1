SELECT unnest(['parquet', 'csv']) AS file_format, CAST(window_start AS DATE) AS dt, count(*) AS row_count,
       count(DISTINCT page) AS pages, CAST(sum(pageviews) AS BIGINT) AS pageviews, sum(revenue) AS revenue,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM ${stored_page_rows}
GROUP BY dt
