SELECT
    score_id,
    model,
    route,
    compensation_eur,
    ticket::DOUBLE AS ticket_price_eur,
    (ticket + 95.96)::DOUBLE AS total_cost,
    CASE WHEN has_distance THEN round_even(income_cents::DOUBLE, 0) / 100 END AS expected_income,
    CASE WHEN has_distance THEN round_even(value_cents::DOUBLE, 0) / 100 END AS ev,
    CASE WHEN has_distance THEN value_cents > 0 END AS ev_profitable
FROM $priced_scores
