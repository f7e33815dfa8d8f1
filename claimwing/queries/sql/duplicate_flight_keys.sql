SELECT
    min(record_id) AS first_record_id,
    max(record_id) AS last_record_id,
    count(*) AS n_filings,
    count(DISTINCT delay_minutes) AS n_distinct_delays,
    min(delay_minutes) AS min_delay,
    max(delay_minutes) AS max_delay,
    coalesce(min(delay_minutes) < 180 AND max(delay_minutes) >= 180, false) AS eligibility_differs
FROM $keyed_records
GROUP BY origin, destination, airline_code, flight_date, sched_dep_hhmm, flight_number
HAVING count(*) >= 2
