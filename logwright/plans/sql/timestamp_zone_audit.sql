WITH zoned AS (
    SELECT service, log_time,
        CASE WHEN written.zone = '' THEN 'none'
            WHEN regexp_matches(written.zone, '^(Z|.00:?00)$') THEN '+00:00'
            ELSE left(written.zone, 3) || ':' || right(written.zone, 2) END AS zone_offset
    FROM ${checked_lines}
    WHERE types['service'] = 'VARCHAR' AND log_time IS NOT NULL
)
SELECT service, zone_offset, count(*) AS line_count,
    count(*) FILTER ((log_time - try_cast(ltrim(zone_offset, '+') || ':00' AS INTERVAL))::DATE <> log_time::DATE)
        AS shifted_count,
    min(log_time) AS first_log_time, max(log_time) AS last_log_time
FROM zoned
GROUP BY ALL
