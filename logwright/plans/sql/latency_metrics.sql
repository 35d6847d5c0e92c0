SELECT *, row_number() OVER (ORDER BY avg_response_time_ms DESC, endpoint) AS row_no
FROM ${refresh_endpoint_latency}
WHERE request_count >= 5
