SELECT id, log_time, service, endpoint, response_time_ms, avg_response_time_ms AS baseline_ms,
    response_time_ms / nullif(avg_response_time_ms, 0) AS slowdown
FROM staging_logs JOIN prior_endpoint_latency USING (endpoint)
WHERE request_count >= 10 AND avg_response_time_ms > 0 AND round(slowdown, 6) >= 5
