WITH members AS (
    SELECT shipped_at, m.key, m.type
    FROM (SELECT * FROM ${line_values} WHERE json_type(entry) = 'OBJECT'), json_each(entry) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY entry_id, m.key)
)
SELECT key AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS line_count, min(shipped_at) AS first_seen, max(shipped_at) AS last_seen,
    key IN ('timestamp', 'service', 'level', 'endpoint', 'response_time_ms', 'status_code', 'message') AS is_loaded
FROM members
GROUP BY ALL
