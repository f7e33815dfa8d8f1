SELECT
    origin,
    destination,
    date_trunc('month', flight_date)::DATE AS month_start,
    count(*) AS n_flights,
    count(*) FILTER (delay_minutes >= 180) AS n_eligible,
    count(*) FILTER (outcome <> 'unchanged') AS n_revised,
    n_eligible / n_flights AS rate
FROM $upsert_flight_updates
WHERE airline_code IN ('WN', 'NK', 'F9', 'G4')
    AND origin IS NOT NULL AND destination IS NOT NULL AND flight_date IS NOT NULL
    AND cancelled IS DISTINCT FROM 1 AND delay_minutes BETWEEN -360 AND 1440
GROUP BY origin, destination, month_start
