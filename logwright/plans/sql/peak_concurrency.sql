WITH events AS (
    SELECT service, unnest([epoch_ms(log_time), epoch_ms(log_time) + response_time_ms]) AS ms, unnest([1, -1]) AS step
    FROM staging_logs
    WHERE response_time_ms > 0
), timeline AS (
    SELECT *, sum(step) OVER in_order AS in_flight, lead(ms) OVER in_order - ms AS lasts
    FROM events
    WINDOW in_order AS (PARTITION BY service ORDER BY ms)
)
SELECT service, count(*) // 2 AS request_count, max(in_flight)::BIGINT AS peak_in_flight,
    make_timestamp(1000 * first(ms ORDER BY in_flight DESC, ms)) AS peak_at,
    (sum(lasts) FILTER (in_flight > 0))::BIGINT AS busy_ms
FROM timeline
GROUP BY service
