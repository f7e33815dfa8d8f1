WITH places AS (
    SELECT iata, radians(latitude) AS lat, radians(longitude) AS lon
    FROM $airport_lookup
    WHERE isfinite(latitude) AND isfinite(longitude)
), measured AS (
    SELECT
        record_id,
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2 AS h,
        CASE WHEN h IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(greatest(least(h, 1), 0))) END AS distance_km
    FROM flights
    LEFT JOIN places AS a ON a.iata = origin
    LEFT JOIN places AS b ON b.iata = dest
)
SELECT
    record_id,
    distance_km,
    CASE WHEN distance_km < 1500 THEN 250 WHEN distance_km < 3500 THEN 400 WHEN distance_km IS NOT NULL THEN 600 END
        AS compensation_eur
FROM measured
