SELECT service, time_bucket(INTERVAL 15 MINUTES, log_time) AS quarter_hour
FROM staging_logs
GROUP BY service, quarter_hour
HAVING count(*) FILTER (log_level = 'ERROR') >= greatest(2, count(*) / 4)
