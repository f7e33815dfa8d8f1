WITH texts AS (
    SELECT column_name, value
    FROM (
        SELECT
            fl_date, airline, airline_code, origin, origin_city, dest, dest_city, cancellation_code, aircraft_type,
            aircraft_registration_date
        FROM flights
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), numbers AS (
    SELECT column_name, if(isnan(value), NULL, value) AS value
    FROM (
        SELECT COLUMNS(* EXCLUDE (
            fl_date, airline, airline_code, origin, origin_city, dest, dest_city, cancellation_code, aircraft_type,
            aircraft_registration_date, record_id
        ))::DOUBLE
        FROM flights
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), cells AS (
    SELECT column_name, value AS text, NULL AS number FROM texts
    UNION ALL
    SELECT column_name, NULL, value FROM numbers
)
SELECT
    column_name,
    count(cells.column_name) AS n_rows,
    n_rows - count(text) - count(number) AS n_missing,
    n_missing = n_rows AS all_missing,
    count(DISTINCT text) + count(DISTINCT number) AS n_distinct,
    min(number) AS min_value,
    max(number) AS max_value
FROM (DESCRIBE SELECT * EXCLUDE (record_id) FROM flights)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
