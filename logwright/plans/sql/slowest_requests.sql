SELECT id, service, log_time::DATE AS log_date,
    row_number() OVER (PARTITION BY service, log_time::DATE ORDER BY response_time_ms DESC, id) AS row_no,
    log_time, endpoint, response_time_ms, status_code
FROM staging_logs
WHERE response_time_ms IS NOT NULL
QUALIFY row_no <= 3
