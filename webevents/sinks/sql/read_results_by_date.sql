SELECT CAST(session_start AS DATE) AS dt, * EXCLUDE (run_id, batch_id)
FROM ${stored_session_rows}
WHERE dt BETWEEN DATE '2025-02-01' AND DATE '2025-02-03'
