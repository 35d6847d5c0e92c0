WITH RECURSIVE clipped(endpoint, request_count, rounds, kept) AS (
    SELECT endpoint, count(*), 0, list(response_time_ms::HUGEINT)
    FROM ${timed_requests}
    GROUP BY endpoint
    HAVING count(*) >= 10
    UNION ALL
    SELECT endpoint, request_count, rounds + 1,
        [v FOR v IN kept IF (n * v - s) * (n * v - s) <= 9 * (n * q - s * s)] AS inliers
    FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([v * v FOR v IN kept]) AS q FROM clipped)
    WHERE len(inliers) < n
)
SELECT endpoint, request_count, len(kept) AS kept_count, list_avg(kept) AS baseline_ms,
    list_max(kept)::INT AS max_kept_ms, rounds
FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY endpoint)
