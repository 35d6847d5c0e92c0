-- Validates the JSON in entries(entry_id, entry), which the enclosing statement defines.
WITH members AS (
    SELECT entry_id, m.key, m.type, m.value ->> '$' AS text
    FROM (SELECT * FROM entries WHERE json_type(entry) = 'OBJECT'), json_each(entry) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY entry_id, m.key)
), objects AS (
    SELECT entry_id, map_from_entries(list((key, text))) AS texts, map_from_entries(list((key, type))) AS types
    FROM members
    GROUP BY entry_id
), typed AS (
    SELECT *,
        regexp_extract(
            texts['timestamp'],
            '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.\d+)?)?)?'
                || '(Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?)?$',
            ['day', 'hh', 'mm', 'ss', 'zone']
        ) AS written,
        try_strptime(
            written['day'] || ' ' || lpad(written['hh'], 2, '0') || lpad(written['mm'], 2, '0')
                || lpad(written['ss'], 2, '0'),
            '%Y-%m-%d %H%M%S'
        ) AS log_time,
        texts['service'] AS service, texts['level'] AS log_level, texts['endpoint'] AS endpoint,
        try_cast(try_cast(texts['response_time_ms'] AS DECIMAL(38, 0)) AS INT) AS response_time_ms,
        try_cast(try_cast(texts['status_code'] AS DECIMAL(38, 0)) AS INT) AS status_code,
        texts['message'] AS message
    FROM entries LEFT JOIN objects USING (entry_id)
)
SELECT *,
    CASE
        WHEN entry IS NULL THEN 'invalid_json'
        WHEN json_type(entry) <> 'OBJECT' THEN 'not_an_object'
        WHEN types['timestamp'] IS NULL OR types['service'] IS NULL OR types['level'] IS NULL THEN 'missing_required'
        WHEN log_time IS NULL THEN 'bad_timestamp'
        WHEN service IS NULL OR log_level IS NULL THEN 'null_required'
        WHEN length(service) > 50 OR length(log_level) > 10 OR length(endpoint) > 100 THEN 'too_long'
        WHEN texts['response_time_ms'] IS NOT NULL AND response_time_ms IS NULL THEN 'bad_number'
        WHEN texts['status_code'] IS NOT NULL AND status_code IS NULL THEN 'bad_number'
    END AS reason
FROM typed
