SELECT service, count(*) AS total_errors, row_number() OVER (ORDER BY count(*) DESC, service) AS row_no
FROM staging_logs
WHERE log_level = 'ERROR' AND log_time >= TIMESTAMP '2025-04-06'
GROUP BY service
QUALIFY row_no <= 5
