WITH errors AS (
    SELECT *, log_time > lag(log_time) OVER in_order + INTERVAL 300 SECONDS AS after_gap
    FROM staging_logs
    WHERE log_level = 'ERROR' AND endpoint IS NOT NULL
    WINDOW in_order AS (PARTITION BY service, endpoint ORDER BY log_time)
)
SELECT service, endpoint, min(log_time) AS first_error_at, max(log_time) AS last_error_at, count(*) AS error_count
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY service, endpoint ORDER BY log_time) AS burst
    FROM errors)
GROUP BY service, endpoint, burst
