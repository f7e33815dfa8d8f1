SELECT
    coalesce(airline_code, 'ALL') AS airline_code,
    coalesce(year::VARCHAR, 'ALL') AS period,
    count(*) AS n_flights,
    count(*) FILTER (is_eligible = 1 AND compensation_eur = 250) AS n_250,
    count(*) FILTER (is_eligible = 1 AND compensation_eur = 400) AS n_400,
    count(*) FILTER (is_eligible = 1 AND compensation_eur = 600) AS n_600,
    sum(is_eligible * compensation_eur)::BIGINT AS owed_eur,
    0.7 * owed_eur / n_flights AS expected_payout_per_flight
FROM $clean_flights AS clean
WHERE year IS NOT NULL AND compensation_eur IS NOT NULL
GROUP BY ROLLUP (clean.airline_code, year)
HAVING count(*) > 0
