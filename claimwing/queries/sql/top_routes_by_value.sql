SELECT
    model,
    route,
    count(*) AS n_flights,
    round_even(10000 * sum(p_delay::VARCHAR::DECIMAL(21, 20)) / count(*), 0) / 10000 AS mean_p,
    round_even(sum(cents) / count(*), 0) / 100 AS mean_ev,
    max(cents) / 100 AS max_ev,
    round_even(1000 * count(*) FILTER (value_cents > 0) / count(*), 0) / 10 AS pct_profitable,
    arg_min(compensation_eur, score_id) AS compensation_eur,
    row_number() OVER (PARTITION BY model ORDER BY mean_ev DESC, route)::INT AS rank_no
FROM (SELECT *, round_even(value_cents::DOUBLE, 0) AS cents FROM $priced_scores)
WHERE has_distance AND route IS NOT NULL
GROUP BY model, route
HAVING n_flights >= 10
QUALIFY rank_no <= 10
