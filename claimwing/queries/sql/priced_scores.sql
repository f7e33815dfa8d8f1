-- The valid test scores with their band, and their value both as a double and in exact decimal cents.
SELECT
    *,
    coalesce(NOT isnan(distance_km), false) AS has_distance,
    CASE WHEN NOT has_distance OR distance_km < 1500 THEN 250 WHEN distance_km < 3500 THEN 400 ELSE 600 END
        AS compensation_eur,
    CASE compensation_eur WHEN 250 THEN 35 WHEN 400 THEN 55 ELSE 90 END AS ticket,
    0.7 * p_delay * compensation_eur - ticket - 95.96 AS value,
    70 * p_delay::VARCHAR::DECIMAL(21, 20) * compensation_eur AS income_cents,
    income_cents - 100 * ticket - 9596 AS value_cents
FROM flight_scores
WHERE split = 'test' AND NOT isnan(p_delay) AND p_delay BETWEEN 0 AND 1 AND NOT coalesce(distance_km < 0, false)
