WITH violations(constraint_name, violation_count, first_id) AS (
    SELECT 'id_unique', count(*), min(id)
    FROM (SELECT id FROM staging_logs QUALIFY id IS NULL OR count(*) OVER (PARTITION BY id) > 1)
    UNION ALL SELECT 'log_time_not_null', count(*), min(id) FROM staging_logs WHERE log_time IS NULL
    UNION ALL SELECT 'service_not_null', count(*), min(id) FROM staging_logs WHERE service IS NULL
    UNION ALL SELECT 'log_level_not_null', count(*), min(id) FROM staging_logs WHERE log_level IS NULL
    UNION ALL SELECT 'service_length', count(*), min(id) FROM staging_logs WHERE length(service) > 50
    UNION ALL SELECT 'log_level_length', count(*), min(id) FROM staging_logs WHERE length(log_level) > 10
    UNION ALL SELECT 'endpoint_length', count(*), min(id) FROM staging_logs WHERE length(endpoint) > 100
)
SELECT constraint_name, (SELECT count(*) FROM staging_logs) AS checked_count, violation_count, first_id
FROM violations
