WITH numbered AS (
    SELECT *, count(*) FILTER (log_level <> 'ERROR')
        OVER (PARTITION BY service, endpoint ORDER BY log_time DESC, id DESC) AS run
    FROM staging_logs
    WHERE endpoint IS NOT NULL
), failures AS (
    SELECT service, count(*) FILTER (log_level = 'ERROR') AS errors,
        date_sub('second', min(log_time), min(log_time) FILTER (log_level <> 'ERROR')) AS recovery
    FROM numbered
    GROUP BY service, endpoint, run
)
SELECT service, count(*) AS failure_count, count(*) - count(recovery) AS open_count, max(errors) AS longest_run,
    avg(recovery) AS avg_recovery_seconds, max(recovery) AS max_recovery_seconds
FROM failures
WHERE errors > 0
GROUP BY service
