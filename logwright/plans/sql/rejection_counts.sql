SELECT shipped_at::DATE AS shipped_date, reason, count(*) AS line_count, min(line_id) AS example_line_id,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY shipped_date) AS share_percent
FROM ${checked_lines}
GROUP BY shipped_date, reason
QUALIFY reason IS NOT NULL
