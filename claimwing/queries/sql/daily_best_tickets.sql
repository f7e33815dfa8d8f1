SELECT
    model,
    flight_date,
    score_id,
    route,
    p_delay,
    round_even(value_cents::DOUBLE, 0) / 100 AS ev,
    CASE WHEN NOT isnan(delay_minutes) THEN 0.7 * (delay_minutes >= 180)::INT * compensation_eur - ticket - 95.96 END
        ::DOUBLE AS realized_profit
FROM $priced_scores
WHERE has_distance AND flight_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model, flight_date ORDER BY ev DESC, score_id) = 1
