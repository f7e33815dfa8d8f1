-- The logged scores that are probabilities and have an outcome.
SELECT *, (delay_minutes >= 180)::INT AS positive
FROM flight_scores
WHERE NOT isnan(p_delay) AND p_delay BETWEEN 0 AND 1 AND NOT isnan(delay_minutes)
