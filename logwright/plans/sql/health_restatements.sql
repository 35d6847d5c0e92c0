SELECT service, log_date, if(p.total_requests IS NULL, 'added', 'restated') AS change_kind,
    p.total_requests AS old_total, n.total_requests AS new_total,
    p.error_count AS old_errors, n.error_count AS new_errors,
    p.success_count AS old_successes, n.success_count AS new_successes
FROM ${service_health} n LEFT JOIN prior_service_health p USING (service, log_date)
WHERE old_total IS NULL OR old_total <> new_total OR old_errors <> new_errors OR old_successes <> new_successes
