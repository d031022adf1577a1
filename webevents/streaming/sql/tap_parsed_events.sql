SELECT event_ts, user_id, event_type, page, country, browser, campaign, revenue FROM ${normalize_events}
