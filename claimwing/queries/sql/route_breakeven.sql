WITH routes AS (
    SELECT
        model,
        route,
        count(*) AS n_flights,
        avg(p_delay) AS mean_p,
        arg_min(compensation_eur, score_id) AS compensation_eur,
        arg_min(ticket, score_id)::DOUBLE AS ticket_price_eur
    FROM $priced_scores
    WHERE has_distance AND route IS NOT NULL
    GROUP BY model, route
    HAVING n_flights >= 10
)
SELECT
    *,
    round((ticket_price_eur + 95.96) / (0.7 * compensation_eur), 4) AS breakeven_p,
    0.7 * mean_p * compensation_eur - 95.96 AS max_ticket_eur,
    max_ticket_eur > ticket_price_eur AS pays
FROM routes
