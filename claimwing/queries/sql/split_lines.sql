-- Every archived line with its unquoted fields and those of its file's header.
WITH split AS (
    SELECT
        *,
        [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)
        ] AS fields
    FROM flight_lines
)
SELECT *, line_id = min(line_id) OVER whole_file AS is_header, arg_min(fields, line_id) OVER whole_file AS names
FROM split
WINDOW whole_file AS (PARTITION BY file_name)
