SELECT window_start, window_end, page, pageviews, unique_users, unique_sessions, purchases, revenue, run_id,
       count(*) OVER versions AS copies, min(pageviews) OVER versions <> max(pageviews) OVER versions AS conflicting
FROM ${stored_page_rows}
WINDOW versions AS (PARTITION BY window_start, page)
QUALIFY row_number() OVER (versions ORDER BY run_id DESC, batch_id DESC, window_end DESC, pageviews DESC,
                           unique_users DESC, unique_sessions DESC, purchases DESC, revenue DESC) = 1
