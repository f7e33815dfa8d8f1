SELECT
    origin,
    flight_date,
    count(*) AS n_records,
    count(*) FILTER (cancelled = 1) AS n_cancelled,
    count(*) FILTER (cancelled IS DISTINCT FROM 1 AND delay_minutes BETWEEN -360 AND 1440) AS n_flown,
    count(*) FILTER (cancelled IS DISTINCT FROM 1 AND delay_minutes BETWEEN 180 AND 1440) AS n_eligible,
    100.0 * n_eligible / nullif(n_flown, 0) AS rate_pct
FROM $keyed_records
WHERE origin IS NOT NULL AND flight_date IS NOT NULL
GROUP BY origin, flight_date
