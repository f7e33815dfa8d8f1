SELECT
    update_id, origin, destination, airline_code, flight_date, sched_dep_hhmm, flight_number, delay_minutes,
    count(DISTINCT update_id) OVER flight AS n_filings,
    coalesce(delay_minutes BETWEEN 180 AND 1440 AND cancelled IS DISTINCT FROM 1, false) AS is_claimable,
    NOT is_claimable AND bool_or(is_claimable) OVER flight AS claim_withdrawn
FROM $keyed_updates
WINDOW flight AS (PARTITION BY origin, destination, airline_code, flight_date, sched_dep_hhmm, flight_number)
QUALIFY row_number() OVER (flight ORDER BY received_at DESC, update_id DESC) = 1
