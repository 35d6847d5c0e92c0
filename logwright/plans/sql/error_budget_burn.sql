SELECT service, sum(total_requests)::BIGINT AS total_requests, sum(error_count)::BIGINT AS error_count,
    100 - 100 * sum(error_count) / sum(budget) AS budget_left_percent,
    sum(error_count) FILTER (age < 7) / sum(budget) FILTER (age < 7) AS burn_rate_7d,
    sum(error_count) FILTER (age = 0) / sum(budget) FILTER (age = 0) AS burn_rate_today
FROM (SELECT *, total_requests / 20 AS budget, DATE '2025-04-13' - log_date AS age FROM ${refresh_service_health})
WHERE age BETWEEN 0 AND 27 AND budget > 0
GROUP BY service
