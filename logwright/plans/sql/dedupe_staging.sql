SELECT *, count(*) OVER copies AS copy_count
FROM staging_logs
WINDOW copies AS (PARTITION BY log_time, service, log_level, endpoint, response_time_ms, status_code, message)
QUALIFY id = min(id) OVER copies
