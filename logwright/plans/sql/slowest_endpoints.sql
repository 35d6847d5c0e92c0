SELECT * EXCLUDE (last_updated), row_number() OVER (ORDER BY avg_response_time_ms DESC, endpoint) AS row_no
FROM ${endpoint_latency}
WHERE request_count >= 10
QUALIFY row_no <= 10
