-- What remains in staging gives its rows, and a prior row stays only if staging never produced its key.
WITH logs AS (
    SELECT *, log_time::DATE AS log_date, ingestion_time::DATE IS DISTINCT FROM DATE '2025-04-03' AS remains
    FROM staging_logs
), errors AS (
    SELECT service, log_date, count(*) AS error_count FROM logs WHERE remains AND log_level = 'ERROR' GROUP BY ALL
    UNION ALL BY NAME
    SELECT * FROM prior_daily_error_counts ANTI JOIN ${daily_error_counts} USING (service, log_date)
), latency AS (
    SELECT endpoint, count(*) AS request_count, avg(response_time_ms) AS avg_response_time_ms
    FROM logs WHERE remains AND endpoint IS NOT NULL AND response_time_ms IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT * FROM prior_endpoint_latency ANTI JOIN ${endpoint_latency} USING (endpoint)
), health AS (
    SELECT service, log_date, count(*) AS total_requests, count(*) FILTER (log_level = 'ERROR') AS error_count,
        count(*) FILTER (log_level IN ('INFO', 'DEBUG') OR status_code BETWEEN 200 AND 299) AS success_count,
        avg(response_time_ms) AS avg_response_time_ms
    FROM logs WHERE remains GROUP BY ALL
    UNION ALL BY NAME
    SELECT * FROM prior_service_health ANTI JOIN logs USING (service, log_date)
)
SELECT table_name, service, log_date, endpoint, total_requests, error_count, success_count, request_count,
    avg_response_time_ms
FROM (
    SELECT 'daily_error_counts' AS table_name, * FROM errors
    UNION ALL BY NAME SELECT 'endpoint_latency' AS table_name, * FROM latency
    UNION ALL BY NAME SELECT 'service_health' AS table_name, * FROM health
)
