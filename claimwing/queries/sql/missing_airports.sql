WITH uses AS (
    SELECT 'origin' AS role, origin AS code FROM flights
    UNION ALL
    SELECT 'destination', dest FROM flights
)
SELECT
    role,
    code,
    CASE WHEN iata IS NULL THEN 'unlisted' ELSE 'no_coordinates' END AS reason,
    count(*) AS n_flights,
    row_number() OVER (PARTITION BY role ORDER BY code)::INT AS rank_no
FROM uses
LEFT JOIN $airport_lookup ON iata = code
WHERE code IS NOT NULL AND NOT coalesce(isfinite(latitude) AND isfinite(longitude), false)
GROUP BY role, code, iata
