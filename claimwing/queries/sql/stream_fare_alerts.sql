WITH latest AS (
    SELECT *, CASE WHEN distance_km < 1500 THEN 250 WHEN distance_km < 3500 THEN 400 ELSE 600 END AS compensation_eur
    FROM flight_scores
    WHERE NOT isnan(p_delay) AND p_delay BETWEEN 0 AND 1
        AND NOT isnan(distance_km) AND distance_km >= 0 AND flight_date IS NOT NULL
    QUALIFY score_id = max(score_id) OVER (PARTITION BY flight_id, model)
)
SELECT DISTINCT
    quote_id,
    model,
    flight_id,
    ticket_price_eur,
    compensation_eur,
    0.7 * p_delay * compensation_eur - ticket_price_eur - 95.96 AS ev
FROM fare_quotes
JOIN latest USING (flight_id)
WHERE isfinite(ticket_price_eur) AND ticket_price_eur > 0 AND quoted_at < flight_date::TIMESTAMP AND ev > 0
