WITH records AS (
    SELECT file_id, json_array(log_time, service, log_level, endpoint, response_time_ms, status_code, message) IN (
        SELECT json_array(log_time, service, log_level, endpoint, response_time_ms, status_code, message)
        FROM staging_logs
    ) AS is_staged
    FROM ${checked_file_entries}
    WHERE reason IS NULL
)
SELECT file_id, count(is_staged) AS valid_count, count(*) FILTER (is_staged) AS staged_count,
    count(*) FILTER (NOT is_staged) AS missing_count
FROM log_files LEFT JOIN records USING (file_id)
GROUP BY file_id
