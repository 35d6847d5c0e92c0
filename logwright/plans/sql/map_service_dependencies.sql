WITH RECURSIVE words AS (
    SELECT service, log_time, log_level,
        unnest(list_distinct(regexp_extract_all(message, '[^ \t\r\n,;:=]+'))) AS depends_on
    FROM staging_logs
), mentions AS (
    SELECT service, depends_on, count(*) AS mention_count, count(*) FILTER (log_level = 'ERROR') AS error_count,
        max(log_time) AS last_seen
    FROM words
    WHERE depends_on <> service AND depends_on IN (SELECT service FROM staging_logs)
    GROUP BY ALL
), chains(service, depends_on, hops) AS (
    SELECT service, depends_on, 1 FROM mentions
    UNION
    SELECT chains.service, mentions.depends_on, hops + 1
    FROM chains JOIN mentions ON mentions.service = chains.depends_on
    WHERE hops < (SELECT count(DISTINCT depends_on) FROM mentions)
)
SELECT service, depends_on, hops, coalesce(mention_count, 0) AS mention_count, coalesce(error_count, 0) AS error_count,
    last_seen
FROM (SELECT service, depends_on, min(hops) AS hops FROM chains WHERE service <> depends_on GROUP BY ALL)
LEFT JOIN mentions USING (service, depends_on)
