-- The what-if trips with unusable numbers as null and the standard costs filled in.
SELECT
    scenario_id,
    CASE WHEN isfinite(p_delay) THEN p_delay END AS p,
    CASE WHEN isfinite(distance_km) THEN distance_km END AS km,
    CASE WHEN isfinite(ticket_price_eur) THEN ticket_price_eur END AS ticket,
    CASE WHEN isfinite(transport_cost_eur) THEN transport_cost_eur ELSE 25 END AS transport,
    CASE WHEN isfinite(hourly_wage_eur) THEN hourly_wage_eur ELSE 8.87 END AS wage,
    CASE WHEN isfinite(hours_invested) THEN hours_invested ELSE 8 END AS hours,
    CASE WHEN isfinite(p_claim_denied) THEN p_claim_denied ELSE 0.30 END AS denied,
    ticket + transport + wage * hours AS cost,
    CASE WHEN km < 1500 THEN 250 WHEN km < 3500 THEN 400 ELSE 600 END AS compensation
FROM trip_scenarios
