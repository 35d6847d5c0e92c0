WITH numbered AS (
    SELECT *, quarter_hour - INTERVAL 15 MINUTES * row_number() OVER (PARTITION BY service ORDER BY quarter_hour) AS run
    FROM ${bad_quarters}
), incidents AS (
    SELECT service, min(quarter_hour) AS started_at, max(quarter_hour) + INTERVAL 15 MINUTES AS ended_at
    FROM numbered
    GROUP BY service, run
)
SELECT service, started_at, ended_at, count(*) AS total_requests, count(*) FILTER (log_level = 'ERROR') AS error_count,
    count(DISTINCT endpoint) FILTER (log_level = 'ERROR') AS failing_endpoints
FROM incidents JOIN staging_logs USING (service)
WHERE log_time >= started_at AND log_time < ended_at
GROUP BY ALL
