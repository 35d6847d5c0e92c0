SELECT service, log_time::DATE AS log_date, count(*) AS total_requests,
    count(*) FILTER (log_level = 'ERROR') AS error_count,
    count(*) FILTER (log_level IN ('INFO', 'DEBUG') OR status_code // 100 = 2) AS success_count,
    avg(response_time_ms) AS avg_response_time_ms
FROM staging_logs
GROUP BY ALL
