WITH fresh AS ${endpoint_latency}
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM prior_endpoint_latency ANTI JOIN fresh USING (endpoint)
