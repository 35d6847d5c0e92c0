WITH buckets AS (
    SELECT service,
        CASE WHEN response_time_ms <= 1 THEN greatest(response_time_ms, 0)
            ELSE 1::BIGINT << length(bin(response_time_ms - 1)) END AS bucket_ms,
        count(*) AS request_count, count(*) FILTER (log_level = 'ERROR') AS error_count
    FROM staging_logs
    WHERE response_time_ms IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * sum(request_count) OVER (own ORDER BY bucket_ms) / sum(request_count) OVER own AS cumulative_percent
FROM buckets
WINDOW own AS (PARTITION BY service)
