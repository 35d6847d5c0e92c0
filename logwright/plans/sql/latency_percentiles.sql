SELECT endpoint, n AS request_count, times[1] AS min_ms, times[(50 * n + 99) // 100] AS p50_ms,
    times[(95 * n + 99) // 100] AS p95_ms, times[(99 * n + 99) // 100] AS p99_ms, times[n] AS max_ms
FROM (SELECT endpoint, count(*) AS n, list_sort(list(response_time_ms)) AS times FROM ${timed_requests} GROUP BY ALL)
