WITH entries AS MATERIALIZED (
    SELECT row_number() OVER () AS entry_id, file_id, e.key::INT + 1 AS entry_no, e.value AS entry
    FROM (SELECT * FROM ${file_values} WHERE json_type(root) = 'ARRAY'), json_each(root) e
)
SELECT * FROM ${checked_entries}
