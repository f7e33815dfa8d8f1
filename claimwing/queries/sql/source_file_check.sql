WITH files AS (
    SELECT
        file_name,
        lower(file_name) LIKE '%.csv' AS is_csv,
        count(*) FILTER (NOT is_header AND line_text <> '') AS n_data_lines,
        sum(strlen(line_text) + 1)::BIGINT AS n_bytes,
        any_value(names) AS names
    FROM $split_lines
    GROUP BY file_name
), checked AS (
    SELECT
        * EXCLUDE (names),
        [name FOR name IN ['AIRLINE_CODE', 'ARR_DELAY', 'DEST', 'DISTANCE', 'ORIGIN'] IF NOT list_contains(names, name)]
            AS missing
    FROM files
)
SELECT
    * EXCLUDE (missing),
    coalesce(array_to_string(missing, ','), '') AS missing_required,
    is_csv AND len(missing) = 0 AS accepted,
    accepted AND row_number() OVER (ORDER BY accepted DESC, n_bytes DESC, file_name) = 1 AS is_largest
FROM checked
