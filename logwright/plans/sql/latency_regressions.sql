WITH periods AS (
    SELECT endpoint,
        list_sort(list(response_time_ms) FILTER (log_time < TIMESTAMP '2025-04-06')) AS earlier,
        list_sort(list(response_time_ms) FILTER (log_time >= TIMESTAMP '2025-04-06')) AS recent
    FROM ${timed_requests}
    GROUP BY endpoint
    HAVING count(*) >= 10
)
SELECT endpoint, len(earlier) AS earlier_count, len(recent) AS recent_count,
    earlier[(earlier_count + 1) // 2] AS earlier_median_ms, recent[(recent_count + 1) // 2] AS recent_median_ms,
    recent_median_ms / earlier_median_ms AS slowdown
FROM periods
WHERE earlier_median_ms > 0 AND recent_median_ms >= 1.5 * earlier_median_ms
