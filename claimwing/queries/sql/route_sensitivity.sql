WITH sweeps AS (
    SELECT
        *,
        unnest([
            {'parameter': 'precio_billete_eur', 'lo': 10, 'hi': 100, 'n': 10},
            {'parameter': 'p_delay', 'lo': 0.01, 'hi': 0.40, 'n': 15},
            {'parameter': 'p_claim_denied', 'lo': 0.10, 'hi': 0.70, 'n': 10}
        ], recursive := true)
    FROM $route_breakeven
)
SELECT
    model,
    route,
    parameter,
    point,
    lo + point * (hi - lo) / (n - 1) AS value,
    if(parameter = 'p_delay', value, mean_p) * compensation_eur * (1 - if(parameter = 'p_claim_denied', value, 0.3))
        - if(parameter = 'precio_billete_eur', value, ticket_price_eur) - 95.96 AS ev,
    ev > 0 AS profitable
FROM (SELECT *, unnest(range(n))::INT AS point FROM sweeps)
