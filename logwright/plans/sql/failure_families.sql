WITH RECURSIVE links AS (
    SELECT unnest([service_a, service_b]) AS service, unnest([service_b, service_a]) AS other
    FROM ${co_failing_services}
    WHERE 10 * shared_count >= bad_count_a + bad_count_b - shared_count
), reached(service, member) AS (
    SELECT service, service FROM staging_logs
    UNION
    SELECT reached.service, other FROM reached JOIN links ON links.service = member
)
SELECT service, min(member) AS family, count(*) AS family_size,
    (SELECT count(*) FROM links WHERE links.service = reached.service) AS link_count
FROM reached
GROUP BY service
