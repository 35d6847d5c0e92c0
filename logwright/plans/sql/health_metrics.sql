SELECT *, row_number() OVER (ORDER BY error_rate_percent DESC, service) AS row_no
FROM ${rated_health}
WHERE log_date = DATE '2025-04-13'
