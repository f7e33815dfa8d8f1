WITH clocks AS (
    SELECT 100 * (minute // 60) + minute % 60 AS hhmm, minute FROM range(1441) AS minutes (minute)
), restated AS (
    SELECT
        record_id,
        delay_minutes,
        (
            SELECT (actual.minute - planned.minute + 1440 * day)::DOUBLE AS figure
            FROM range(-3, 4) AS days (day)
            ORDER BY abs(actual.minute - planned.minute + 1440 * day - delay_minutes), day
            LIMIT 1
        ) AS clock_delay,
        CASE
            WHEN isfinite(dep_delay_minutes + elapsed_time - crs_elapsed_time)
                THEN dep_delay_minutes + elapsed_time - crs_elapsed_time
        END AS duration_delay
    FROM $clean_flights
    LEFT JOIN clocks AS planned ON planned.hhmm = sched_arr_hhmm
    LEFT JOIN clocks AS actual ON actual.hhmm = actual_arr_hhmm
)
SELECT
    *,
    CASE
        WHEN clock_delay IS NULL AND duration_delay IS NULL THEN 'unchecked'
        WHEN abs(clock_delay - delay_minutes) > 1 OR abs(duration_delay - delay_minutes) > 1 THEN 'contradicted'
        ELSE 'confirmed'
    END AS status,
    coalesce(
        (clock_delay >= 180) <> (delay_minutes >= 180) OR (duration_delay >= 180) <> (delay_minutes >= 180), false
    ) AS label_in_doubt
FROM restated
