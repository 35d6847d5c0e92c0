SELECT * EXCLUDE (ingestion_time), row_number() OVER (ORDER BY log_time DESC, id DESC) AS row_no
FROM staging_logs
WHERE log_time >= TIMESTAMP '2025-03-10' AND log_time < TIMESTAMP '2025-04-07' AND log_level = 'ERROR'
    AND contains(translate(message, 'TIMEOU', 'timeou'), 'timeout')
