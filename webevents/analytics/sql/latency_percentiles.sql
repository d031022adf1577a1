SELECT page, device, len(sorted) AS samples, sorted[(50 * samples + 99) // 100] AS p50_ms,
       sorted[(95 * samples + 99) // 100] AS p95_ms, sorted[(99 * samples + 99) // 100] AS p99_ms, sorted[-1] AS max_ms
FROM (
    SELECT page, device, list(latency_ms ORDER BY latency_ms) AS sorted
    FROM event_archive
    WHERE latency_ms >= 0
    GROUP BY page, device
)
