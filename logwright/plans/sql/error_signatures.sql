SELECT regexp_replace(regexp_extract(coalesce(message, ''), '^[^\r\n]*'), '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g')
        AS signature,
    count(*) AS error_count, count(DISTINCT service) AS service_count,
    min(log_time) AS first_seen, max(log_time) AS last_seen, min(id) AS example_id,
    min(log_time) >= TIMESTAMP '2025-04-06' AS is_new
FROM staging_logs
WHERE log_level = 'ERROR'
GROUP BY signature
