SELECT endpoint, avg(response_time_ms) AS avg_response_time_ms, count(*) AS request_count,
    sum(response_time_ms)::BIGINT AS total_ms, count(DISTINCT log_time::DATE) AS active_days
FROM ${timed_requests}
GROUP BY endpoint
