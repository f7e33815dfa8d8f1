-- Every original record with its flight key and outcome.
SELECT
    record_id,
    origin,
    dest AS destination,
    airline_code,
    CASE
        WHEN regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(fl_date, '%Y-%m-%d')
        WHEN regexp_full_match(fl_date, '[0-9]{8}') THEN try_strptime(fl_date, '%Y%m%d')
    END::DATE AS flight_date,
    crs_dep_time AS sched_dep_hhmm,
    fl_number AS flight_number,
    if(isnan(arr_delay), NULL, arr_delay) AS delay_minutes,
    if(isnan(cancelled), NULL, cancelled) AS cancelled,
    if(isnan(distance), NULL, distance) AS distance_miles
FROM flights
