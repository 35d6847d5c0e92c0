WITH staging_logs AS (SELECT * FROM ${checked_lines} WHERE reason IS NULL)
SELECT * FROM ${service_health}
