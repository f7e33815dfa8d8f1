-- The scores of any split that can be valued, with their band.
SELECT
    *,
    CASE WHEN distance_km < 1500 THEN 250 WHEN distance_km < 3500 THEN 400 ELSE 600 END AS compensation_eur,
    CASE compensation_eur WHEN 250 THEN 35 WHEN 400 THEN 55 ELSE 90 END AS ticket
FROM flight_scores
WHERE NOT isnan(p_delay) AND p_delay BETWEEN 0 AND 1 AND NOT isnan(distance_km) AND distance_km >= 0
