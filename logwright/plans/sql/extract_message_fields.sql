WITH words AS (
    SELECT id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT id, regexp_split_to_array(message, '[ \t\r\n]') AS parts FROM staging_logs)
)
SELECT id, split_part(word, '=', 1) AS field_name, arg_max(substr(word, strpos(word, '=') + 1), place) AS field_value
FROM words
WHERE regexp_matches(word, '^[A-Za-z_][A-Za-z0-9_]*=')
GROUP BY ALL
