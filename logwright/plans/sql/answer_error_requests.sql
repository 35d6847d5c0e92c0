SELECT r.request_id,
    count(s.service) OVER request AS row_count,
    coalesce(sum(s.error_count) OVER request, 0)::BIGINT AS total_errors,
    s.log_date AS first_log_date, s.service AS first_service, s.error_count AS first_error_count
FROM (SELECT * FROM metric_requests WHERE metric = 'errors') r
LEFT JOIN ${refresh_daily_error_counts} s
    ON coalesce(r.service, '') IN ('', s.service)
    AND coalesce(s.log_date >= r.start_date, true) AND coalesce(s.log_date <= r.end_date, true)
WINDOW request AS (PARTITION BY r.request_id)
QUALIFY row_number() OVER (request ORDER BY s.log_date DESC, s.error_count DESC, s.service) = 1
