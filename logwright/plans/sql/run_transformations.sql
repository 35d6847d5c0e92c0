WITH sizes(table_name, prior_count, written_count, final_count) AS (
    SELECT 'daily_error_counts', (SELECT count(*) FROM prior_daily_error_counts),
        (SELECT count(*) FROM ${daily_error_counts}), (SELECT count(*) FROM ${refresh_daily_error_counts})
    UNION ALL
    SELECT 'endpoint_latency', (SELECT count(*) FROM prior_endpoint_latency),
        (SELECT count(*) FROM ${endpoint_latency}), (SELECT count(*) FROM ${refresh_endpoint_latency})
    UNION ALL
    SELECT 'service_health', (SELECT count(*) FROM prior_service_health),
        (SELECT count(*) FROM ${service_health}), (SELECT count(*) FROM ${refresh_service_health})
)
SELECT table_name, final_count - prior_count AS inserted_count, written_count - inserted_count AS replaced_count,
    written_count, final_count - written_count AS kept_count, final_count
FROM sizes
