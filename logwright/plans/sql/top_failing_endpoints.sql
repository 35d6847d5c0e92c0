WITH endpoints AS (
    SELECT service, endpoint, count(*) AS request_count, count(*) FILTER (log_level = 'ERROR') AS error_count
    FROM staging_logs
    GROUP BY ALL
), failing AS (
    SELECT *, 100 * error_count / request_count AS error_rate_percent,
        100 * error_count / sum(error_count) OVER (PARTITION BY service) AS share_percent
    FROM endpoints
    WHERE error_count > 0
)
SELECT *, row_number() OVER (PARTITION BY service ORDER BY error_count DESC, endpoint) AS row_no
FROM failing
WHERE endpoint IS NOT NULL
QUALIFY row_no <= 3
