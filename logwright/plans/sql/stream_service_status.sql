SELECT service, arg_min(id, age) AS last_id, max(log_time) AS last_seen, arg_min(log_level, age) AS last_level,
    max(log_time) FILTER (log_level = 'ERROR') AS last_error_at,
    coalesce(min(age) FILTER (log_level <> 'ERROR') - 1, count(*)) AS errors_in_a_row, count(*) AS row_count
FROM (SELECT *, row_number() OVER (PARTITION BY service ORDER BY log_time DESC, id DESC) AS age FROM staging_logs)
GROUP BY service
