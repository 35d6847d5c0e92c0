SELECT r.request_id, count(s.endpoint) OVER request AS row_count,
    s.endpoint AS first_endpoint, s.avg_response_time_ms AS first_avg_ms, s.request_count AS first_request_count
FROM (SELECT * FROM metric_requests WHERE metric = 'latency') r
LEFT JOIN ${refresh_endpoint_latency} s
    ON coalesce(r.endpoint, '') IN ('', s.endpoint) AND s.request_count >= coalesce(r.min_requests, 1)
WINDOW request AS (PARTITION BY r.request_id)
QUALIFY row_number() OVER (request ORDER BY s.avg_response_time_ms DESC, s.endpoint) = 1
