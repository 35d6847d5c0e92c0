WITH touched AS (
    SELECT service, log_time::DATE AS log_date
    FROM staging_logs
    WHERE ingestion_time IS NULL OR ingestion_time >= TIMESTAMP '2025-04-07'
)
SELECT *, true AS recomputed FROM ${service_health} SEMI JOIN touched USING (service, log_date)
UNION ALL BY NAME
SELECT *, false AS recomputed FROM prior_service_health ANTI JOIN touched USING (service, log_date)
