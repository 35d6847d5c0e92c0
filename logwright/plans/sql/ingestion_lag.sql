WITH services AS (
    SELECT service, count(*) AS row_count, count(*) - count(lag) AS unstamped_count,
        count(*) FILTER (lag < 0) AS early_count, count(*) FILTER (lag > 86400) AS late_count,
        list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags
    FROM (SELECT service, date_diff('second', log_time, ingestion_time) AS lag FROM staging_logs)
    GROUP BY service
)
SELECT * EXCLUDE (lags), lags[(50 * len(lags) + 99) // 100] AS p50_lag_seconds,
    lags[(99 * len(lags) + 99) // 100] AS p99_lag_seconds, lags[-1] AS max_lag_seconds
FROM services
