SELECT r.request_id, r.answered_date, count(s.service) OVER request AS row_count,
    s.service AS first_service, s.error_rate_percent AS first_error_rate_percent
FROM (SELECT *, coalesce(log_date, requested_at::DATE) AS answered_date FROM metric_requests WHERE metric = 'health') r
LEFT JOIN ${rated_health} s ON s.log_date = r.answered_date AND coalesce(r.service, '') IN ('', s.service)
WINDOW request AS (PARTITION BY r.request_id)
QUALIFY row_number() OVER (request ORDER BY s.error_rate_percent DESC, s.service) = 1
