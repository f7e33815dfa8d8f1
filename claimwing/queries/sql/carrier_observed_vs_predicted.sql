SELECT
    model,
    airline_code,
    count(*) AS n_flights,
    round_even(100000 * sum(positive) / count(*), 0) / 1000 AS observed_pct,
    round_even(100000 * sum(p_delay::VARCHAR::DECIMAL(21, 20)) / count(*), 0) / 1000 AS predicted_pct,
    row_number() OVER (PARTITION BY model ORDER BY observed_pct DESC, airline_code)::INT AS observed_rank,
    row_number() OVER (PARTITION BY model ORDER BY predicted_pct DESC, airline_code)::INT AS predicted_rank
FROM $labelled_scores
WHERE split = 'test' AND airline_code IS NOT NULL
GROUP BY model, airline_code
