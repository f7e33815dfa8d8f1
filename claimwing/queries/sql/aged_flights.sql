-- The clean flights with their route and the age of their aircraft in 2027.
SELECT
    * EXCLUDE (built),
    upper(origin) || '-' || upper(destination) AS route,
    2027 - year(CASE
        WHEN regexp_full_match(built, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(built, '%Y-%m-%d')
        WHEN regexp_full_match(built, '[0-9]{8}') THEN try_strptime(built, '%Y%m%d')
    END::DATE)::INT AS aircraft_age
FROM (SELECT *, aircraft_registration_date AS built FROM $clean_flights)
