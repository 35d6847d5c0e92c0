WITH entries AS MATERIALIZED ${line_values}
SELECT * FROM ${checked_entries}
