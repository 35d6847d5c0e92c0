SELECT *, row_number() OVER (ORDER BY log_date DESC, error_count DESC, service) AS row_no
FROM ${daily_error_counts}
