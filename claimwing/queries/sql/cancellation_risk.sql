WITH scheduled AS (
    SELECT
        keyed.airline_code,
        upper(keyed.origin) || '-' || upper(destination) AS route,
        CASE WHEN bool_or(removed_by = 7) THEN 'clean' ELSE arg_min(
            CASE WHEN keyed.cancelled = 1 THEN 'cancelled' WHEN diverted = 1 THEN 'diverted' ELSE 'unusable' END,
            record_id
        ) END AS fate,
        bool_or(removed_by = 7 AND delay_minutes >= 180) AS is_eligible
    FROM $keyed_records AS keyed JOIN $record_verdicts USING (record_id) JOIN flights USING (record_id)
    WHERE removed_by > 1 AND keyed.origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY keyed.origin, destination, keyed.airline_code, flight_date, sched_dep_hhmm, flight_number
)
SELECT
    airline_code,
    route,
    count(*) AS n_scheduled,
    count(*) FILTER (fate = 'clean') AS n_clean,
    count(*) FILTER (fate = 'cancelled') AS n_cancelled,
    count(*) FILTER (fate = 'diverted') AS n_diverted,
    count(*) FILTER (fate = 'unusable') AS n_unusable,
    count(*) FILTER (is_eligible) AS n_eligible,
    100 * n_cancelled / n_scheduled AS cancelled_pct,
    100 * n_eligible / nullif(n_clean, 0) AS clean_rate_pct,
    100 * n_eligible / n_scheduled AS booked_rate_pct
FROM scheduled
GROUP BY airline_code, route
