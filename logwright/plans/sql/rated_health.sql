SELECT *, (20000 * error_count + greatest(total_requests, 1)) // (2 * greatest(total_requests, 1)) / 100
    AS error_rate_percent
FROM ${refresh_service_health}
