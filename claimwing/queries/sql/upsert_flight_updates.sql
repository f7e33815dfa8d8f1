SELECT
    origin, destination, airline_code, flight_date, sched_dep_hhmm, flight_number,
    CASE
        WHEN update_id IS NULL THEN 'unchanged'
        WHEN count(record_id) OVER flight > 0 THEN 'updated'
        ELSE 'inserted'
    END AS outcome,
    coalesce(update_id, record_id) AS source_id,
    delay_minutes,
    cancelled,
    distance_miles
FROM (FROM $keyed_records UNION ALL BY NAME FROM $keyed_updates)
WINDOW flight AS (PARTITION BY origin, destination, airline_code, flight_date, sched_dep_hhmm, flight_number)
QUALIFY row_number() OVER (flight ORDER BY received_at DESC NULLS LAST, update_id DESC, record_id) = 1
