WITH scored AS (
    SELECT * FROM $priced_scores WHERE has_distance
), bands AS (
    SELECT model, unnest([250, 400, 600]) AS compensation_eur FROM (SELECT DISTINCT model FROM scored)
), offers AS (
    SELECT *, 5 + point * 115 / 99 AS price, (price + 95.96) / (0.7 * compensation_eur) AS breakeven
    FROM (SELECT *, unnest(range(100))::INT AS point FROM bands)
)
SELECT
    model,
    compensation_eur,
    point,
    price AS ticket_price_eur,
    least(round_even(round(10000 * breakeven, 8), 0) / 10000, 1) AS breakeven_p,
    count(score_id) AS n_flights,
    count(*) FILTER (p_delay > breakeven) AS n_above
FROM offers
LEFT JOIN scored USING (model, compensation_eur)
GROUP BY model, compensation_eur, point, price, breakeven
