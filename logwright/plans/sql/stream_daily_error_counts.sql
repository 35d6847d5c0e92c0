SELECT log_date, service, count(*) FILTER (is_late IS NOT TRUE) AS error_count, count(*) FILTER (is_late) AS late_count
FROM (SELECT *, log_time::DATE AS log_date, ingestion_time >= log_date + INTERVAL 48 HOURS AS is_late FROM staging_logs)
WHERE log_level = 'ERROR'
GROUP BY ALL
