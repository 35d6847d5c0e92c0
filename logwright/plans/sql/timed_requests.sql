SELECT * FROM staging_logs WHERE endpoint IS NOT NULL AND response_time_ms IS NOT NULL
