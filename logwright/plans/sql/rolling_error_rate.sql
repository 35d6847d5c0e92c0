WITH daily AS ${service_health},
series AS (
    SELECT service, log_date, coalesce(total_requests, 0) AS total_requests, coalesce(error_count, 0) AS error_count
    FROM (SELECT service, min(log_date) AS first_day, max(log_date) AS last_day FROM daily GROUP BY service)
    JOIN (SELECT DISTINCT log_date FROM daily) ON log_date BETWEEN first_day AND last_day
    LEFT JOIN daily USING (service, log_date)
)
SELECT *, (sum(total_requests) OVER one_week)::BIGINT AS requests_7d,
    (sum(error_count) OVER one_week)::BIGINT AS errors_7d,
    100 * errors_7d / nullif(requests_7d, 0) AS error_rate_7d_percent,
    (2 * errors_7d - sum(error_count) OVER two_weeks)::BIGINT AS errors_change
FROM series
WINDOW one_week AS (PARTITION BY service ORDER BY log_date RANGE INTERVAL 6 DAYS PRECEDING),
    two_weeks AS (PARTITION BY service ORDER BY log_date RANGE INTERVAL 13 DAYS PRECEDING)
