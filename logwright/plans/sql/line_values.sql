-- DuckDB lets trailing commas, NaN and Infinity pass, which JSON does not.
SELECT row_number() OVER () AS entry_id, *,
    CASE WHEN json_valid(line_text)
        AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
    THEN line_text::JSON END AS entry
FROM log_lines
