SELECT *, row_number() OVER (ORDER BY error_rate_percent DESC NULLS LAST, service) AS row_no
FROM (SELECT * REPLACE (if(total_requests = 0, NULL, error_rate_percent) AS error_rate_percent) FROM ${rated_health})
WHERE log_date = DATE '2025-04-13'
