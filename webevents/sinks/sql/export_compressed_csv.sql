SELECT * FROM ${archived_events}
