SELECT *, row_number() OVER (ORDER BY log_date DESC, error_count DESC, service) AS row_no
FROM ${refresh_daily_error_counts}
WHERE service = 'edge-gateway' AND log_date BETWEEN DATE '2025-02-24' AND DATE '2025-03-23'
