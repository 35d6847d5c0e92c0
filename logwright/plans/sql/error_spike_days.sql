SELECT service, log_date, error_count, count(*) OVER earlier AS baseline_days,
    avg(error_count) OVER earlier AS baseline_mean, stddev_pop(error_count) OVER earlier AS baseline_stddev,
    (error_count - baseline_mean) / greatest(baseline_stddev, 1) AS z_score
FROM ${service_health}
WINDOW earlier AS (
    PARTITION BY service ORDER BY log_date RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_days >= 7 AND round(z_score, 6) >= 3
