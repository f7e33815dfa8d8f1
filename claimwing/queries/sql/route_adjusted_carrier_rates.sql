WITH rated AS (
    SELECT *, avg(is_eligible) OVER (PARTITION BY route) AS route_rate, avg(is_eligible) OVER () AS overall_rate
    FROM $aged_flights
)
SELECT
    airline_code,
    count(*) AS n_flights,
    sum(is_eligible)::BIGINT AS n_eligible,
    100 * avg(is_eligible) AS raw_rate_pct,
    sum(route_rate) AS expected_eligible,
    n_eligible / nullif(expected_eligible, 0) * 100 * any_value(overall_rate) AS adjusted_rate_pct
FROM rated
GROUP BY airline_code
