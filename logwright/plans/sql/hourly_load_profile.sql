WITH hours AS (
    SELECT service, isodow(log_time)::INT AS day_of_week, hour(log_time)::INT AS hour_of_day,
        count(*) AS total_requests, count(*) FILTER (log_level = 'ERROR') AS error_count,
        avg(response_time_ms) AS avg_response_time_ms, max(in_minute) AS peak_per_minute
    FROM (SELECT *, count(*) OVER (PARTITION BY service, date_trunc('minute', log_time)) AS in_minute FROM staging_logs)
    GROUP BY ALL
)
SELECT *, 100 * total_requests / sum(total_requests) OVER (PARTITION BY service) AS share_percent
FROM hours
