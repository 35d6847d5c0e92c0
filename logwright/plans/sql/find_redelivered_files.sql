SELECT file_id, first_value(file_id) OVER copies AS original_file_id,
    file_path = first_value(file_path) OVER copies AS same_path,
    date_sub('second', first_value(landed_at) OVER copies, landed_at) AS delay_seconds
FROM log_files
WHERE file_text IS NOT NULL
WINDOW copies AS (PARTITION BY file_text ORDER BY landed_at, file_id)
QUALIFY file_id <> original_file_id
