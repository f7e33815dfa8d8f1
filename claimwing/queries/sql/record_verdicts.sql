-- Every original record with the number of the rule that removes it, or 7 if none does.
WITH screened AS (
    SELECT
        *,
        CASE
            WHEN NOT coalesce(airline_code IN ('WN', 'NK', 'F9', 'G4'), false) THEN 1
            WHEN cancelled = 1 OR delay_minutes IS NULL THEN 2
            WHEN delay_minutes NOT BETWEEN -360 AND 1440 THEN 3
        END AS early_rule
    FROM $keyed_records
), grouped AS (
    SELECT
        *,
        min(record_id) OVER (
            PARTITION BY early_rule, origin, destination, airline_code, flight_date, sched_dep_hhmm, flight_number
        ) AS first_record_id
    FROM screened
)
SELECT
    record_id,
    first_record_id,
    CASE
        WHEN early_rule IS NOT NULL THEN early_rule
        WHEN record_id > first_record_id THEN 4
        WHEN origin IS NULL OR destination IS NULL THEN 5
        WHEN distance_miles < 0 THEN 6
        ELSE 7
    END AS removed_by
FROM grouped
