SELECT
    scenario_id,
    compensation AS compensation_eur,
    CASE
        WHEN denied = 1 THEN 'Infinity'::DOUBLE
        ELSE round_even(round(10000 * cost / (compensation * (1 - denied)), 8), 0) / 10000
    END AS breakeven_p
FROM $completed_scenarios
WHERE ticket IS NOT NULL AND km >= 0 AND denied BETWEEN 0 AND 1
