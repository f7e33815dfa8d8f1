SELECT
    scenario_id,
    CASE
        WHEN p IS NULL OR km IS NULL OR ticket IS NULL THEN 'missing_input'
        WHEN p NOT BETWEEN 0 AND 1 THEN 'bad_p_delay'
        WHEN denied NOT BETWEEN 0 AND 1 THEN 'bad_p_denied'
        WHEN km < 0 THEN 'negative_distance'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN compensation END AS compensation_eur,
    CASE WHEN status = 'ok' THEN round_even(round(100 * income, 8), 0) / 100 END AS expected_income,
    CASE WHEN status = 'ok' THEN round_even(round(100 * cost, 8), 0) / 100 END AS total_cost,
    CASE WHEN status = 'ok' THEN round_even(round(100 * (income - cost), 8), 0) / 100 END AS ev,
    CASE WHEN status = 'ok' THEN income > cost END AS profitable
FROM (SELECT *, p * compensation * (1 - denied) AS income FROM $completed_scenarios)
