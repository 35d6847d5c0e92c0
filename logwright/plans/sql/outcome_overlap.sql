WITH outcomes AS (
    SELECT *, log_level = 'ERROR' AS failed,
        log_level IN ('INFO', 'DEBUG') OR coalesce(status_code // 100 = 2, false) AS succeeded
    FROM staging_logs
)
SELECT service, count(*) AS total_requests,
    count(*) FILTER (failed AND NOT succeeded) AS error_only,
    count(*) FILTER (succeeded AND NOT failed) AS success_only,
    count(*) FILTER (failed AND succeeded) AS both_count,
    count(*) FILTER (NOT failed AND NOT succeeded) AS neither_count,
    count(*) FILTER (log_level NOT IN ('DEBUG', 'INFO', 'WARN', 'ERROR')) AS odd_level_count
FROM outcomes
GROUP BY service
