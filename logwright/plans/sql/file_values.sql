-- DuckDB lets trailing commas, NaN and Infinity pass, which JSON does not.
SELECT *,
    CASE WHEN json_valid(file_text)
        AND NOT regexp_matches(regexp_replace(file_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
    THEN file_text::JSON END AS root
FROM log_files
