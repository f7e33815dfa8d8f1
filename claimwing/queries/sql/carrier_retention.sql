SELECT
    airline_code,
    any_value(airline_name) AS airline_name,
    count(*) AS n_flights,
    airline_code IN ('WN', 'NK', 'F9', 'G4') AS is_kept,
    100.0 * count(*) / (SELECT count(*) FROM flights) AS pct_of_all,
    CASE WHEN is_kept THEN 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY is_kept) END AS pct_of_kept
FROM flights
LEFT JOIN carriers USING (airline_code)
WHERE airline_code IS NOT NULL
GROUP BY airline_code
