SELECT
    model,
    score_id,
    route,
    airline_code,
    CASE WHEN dep_hour BETWEEN 0 AND 23 THEN ['madrugada', 'manana', 'tarde', 'noche'][dep_hour // 6 + 1] END
        AS departure_hour_bin,
    round_even((10000 * p_delay::VARCHAR::DECIMAL(21, 20))::DOUBLE, 0) / 10000 AS p_delay,
    compensation_eur,
    ticket::DOUBLE AS ticket_price_eur,
    round_even(value_cents::DOUBLE, 0) / 100 AS ev
FROM $priced_scores
WHERE has_distance
QUALIFY row_number() OVER (PARTITION BY model ORDER BY ev DESC, score_id) = 1
