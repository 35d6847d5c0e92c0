WITH fresh AS ${daily_error_counts}
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM prior_daily_error_counts ANTI JOIN fresh USING (log_date, service)
