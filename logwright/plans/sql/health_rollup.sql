SELECT ['service_week', 'service', 'week', 'all'][grouping(service, week_start) + 1] AS grain, service, week_start,
    count(*) AS total_requests, count(*) FILTER (log_level = 'ERROR') AS error_count,
    count(*) FILTER (log_level IN ('INFO', 'DEBUG') OR status_code // 100 = 2) AS success_count,
    avg(response_time_ms) AS avg_response_time_ms,
    (20000 * error_count + total_requests) // (2 * total_requests) / 100 AS error_rate_percent
FROM (SELECT *, date_trunc('week', log_time)::DATE AS week_start FROM staging_logs)
GROUP BY CUBE (service, week_start)
HAVING count(*) > 0
