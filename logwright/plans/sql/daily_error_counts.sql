SELECT log_time::DATE AS log_date, service, count(*) AS error_count
FROM staging_logs
WHERE log_level = 'ERROR'
GROUP BY ALL
