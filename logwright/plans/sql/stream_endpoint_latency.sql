SELECT endpoint, avg(response_time_ms) AS avg_response_time_ms, count(*) AS request_count,
    max(log_time) AS last_log_time
FROM ${timed_requests}
GROUP BY endpoint
