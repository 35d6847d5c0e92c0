SELECT array_to_string(
        [if(part SIMILAR TO '[0-9]+', ':id', part) FOR part IN string_split(split_part(endpoint, '?', 1), '/')], '/'
    ) AS route,
    count(DISTINCT endpoint) AS endpoint_count, count(*) AS request_count,
    count(*) FILTER (log_level = 'ERROR') AS error_count, count(response_time_ms) AS timed_count,
    avg(response_time_ms) AS avg_response_time_ms
FROM staging_logs
WHERE endpoint IS NOT NULL
GROUP BY route
