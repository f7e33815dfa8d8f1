WITH routes AS (
    SELECT
        route,
        count(*) AS n,
        sum(is_eligible)::BIGINT AS n_eligible,
        arg_min(distance_km, record_id) AS distance_km,
        arg_min(compensation_eur, record_id) AS compensation,
        avg(is_eligible) AS rate
    FROM $aged_flights AS flights
    WHERE flights.distance_km IS NOT NULL
    GROUP BY route
    HAVING count(*) >= 10
), intervals AS (
    SELECT
        *,
        (rate + 1.96 ^ 2 / (2 * n)) / (1 + 1.96 ^ 2 / n) AS center,
        1.96 * sqrt(rate * (1 - rate) / n + 1.96 ^ 2 / (4 * n * n)) / (1 + 1.96 ^ 2 / n) AS margin,
        CASE compensation WHEN 250 THEN 35 WHEN 400 THEN 55 ELSE 90 END + 95.96 AS cost
    FROM routes
)
SELECT
    route,
    n AS n_flights,
    n_eligible,
    distance_km,
    rate,
    CASE WHEN n_eligible = 0 THEN 0 ELSE center - margin END AS rate_low,
    center + margin AS rate_high,
    0.7 * rate * compensation - cost AS ev,
    0.7 * rate_low * compensation - cost AS ev_low,
    0.7 * rate_high * compensation - cost AS ev_high
FROM intervals
