WITH neighbours AS (
    SELECT service, moment, lead(moment) OVER (PARTITION BY service ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT service, date_trunc('second', log_time) AS moment FROM staging_logs)
)
SELECT service, moment AS silent_from, coalesce(next_moment, TIMESTAMP '2025-04-14') AS silent_until,
    date_sub('second', silent_from, silent_until) AS silent_seconds, next_moment IS NULL AS is_open
FROM neighbours
WHERE silent_seconds > 7200
