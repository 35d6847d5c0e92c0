SELECT service, log_time::DATE AS log_date, count(*) AS total_requests,
    count(*) FILTER (status_code // 100 = 2) AS status_2xx, count(*) FILTER (status_code // 100 = 3) AS status_3xx,
    count(*) FILTER (status_code // 100 = 4) AS status_4xx, count(*) FILTER (status_code // 100 = 5) AS status_5xx,
    count(*) FILTER (status_code NOT BETWEEN 200 AND 599) AS status_other,
    count(*) FILTER (status_code IS NULL) AS status_missing,
    count(*) FILTER (status_code // 100 = 5 AND log_level <> 'ERROR') AS unflagged_5xx,
    first(status_code ORDER BY frequency DESC, status_code) AS commonest_status
FROM (SELECT *, count(status_code) OVER (PARTITION BY service, log_time::DATE, status_code) AS frequency
    FROM staging_logs)
GROUP BY ALL
