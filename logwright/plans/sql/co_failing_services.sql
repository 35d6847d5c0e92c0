WITH bad AS (SELECT *, count(*) OVER (PARTITION BY service) AS bad_count FROM ${bad_quarters})
SELECT a.service AS service_a, b.service AS service_b, count(*) AS shared_count,
    a.bad_count AS bad_count_a, b.bad_count AS bad_count_b,
    count(*) / (a.bad_count + b.bad_count - count(*)) AS similarity
FROM bad a JOIN bad b ON a.quarter_hour = b.quarter_hour AND a.service < b.service
GROUP BY a.service, b.service, a.bad_count, b.bad_count
