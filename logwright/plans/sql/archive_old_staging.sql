SELECT log_time::DATE AS log_date, if(log_time < TIMESTAMP '2025-03-14', 'archive', 'staging') AS stored_in,
    count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM staging_logs
GROUP BY ALL
