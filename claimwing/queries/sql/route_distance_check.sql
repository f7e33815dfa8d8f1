SELECT
    origin,
    dest AS destination,
    count(*) AS n_flights,
    min(km) AS min_reported_km,
    max(km) AS max_reported_km,
    distance_km AS great_circle_km,
    compensation_eur,
    count(*) FILTER (compensation_eur <> CASE WHEN km < 1500 THEN 250 WHEN km < 3500 THEN 400 ELSE 600 END)
        AS n_band_mismatch
FROM (SELECT *, distance * 1.60934 AS km FROM flights WHERE isfinite(distance) AND distance >= 0)
JOIN $distances_from_coordinates USING (record_id)
WHERE distance_km IS NOT NULL
GROUP BY origin, dest, distance_km, compensation_eur
