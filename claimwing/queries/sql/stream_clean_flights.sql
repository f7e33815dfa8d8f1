SELECT
    record_id, origin, destination, airline_code, flight_date, sched_dep_hhmm, flight_number, delay_minutes,
    is_eligible, departure_hour_bin, is_holiday_period, distance_km, compensation_eur
FROM $clean_flights
