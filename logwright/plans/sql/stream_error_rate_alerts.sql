WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, log_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM staging_logs
)
SELECT service, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS total_requests,
    count(*) FILTER (log_level = 'ERROR') AS error_count,
    (20000 * error_count + total_requests) // (2 * total_requests) / 100 AS error_rate_percent
FROM placed
GROUP BY service, window_start
HAVING error_count >= 3 AND 4 * error_count >= total_requests
