SELECT endpoint, avg(response_time_ms) AS avg_response_time_ms, count(*) AS request_count,
    TIMESTAMP '2025-04-14 06:00:00' AS last_updated
FROM ${timed_requests}
GROUP BY endpoint
