WITH fresh AS ${service_health}
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM prior_service_health ANTI JOIN fresh USING (service, log_date)
