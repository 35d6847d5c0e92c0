SELECT service,
    list({'log_date': log_date, 'service': service, 'error_count': error_count} ORDER BY log_date DESC) AS data_rows,
    count(*) AS row_count
FROM ${refresh_daily_error_counts}
GROUP BY service
