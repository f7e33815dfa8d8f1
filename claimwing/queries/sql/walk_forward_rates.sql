WITH forecasts AS (
    SELECT
        month_start,
        is_eligible,
        avg(is_eligible) OVER earlier AS global_forecast,
        count(*) OVER earlier_on_route < 30 AS falls_back,
        CASE WHEN falls_back THEN global_forecast ELSE avg(is_eligible) OVER earlier_on_route END AS forecast
    FROM (SELECT *, date_trunc('month', flight_date)::DATE AS month_start FROM $aged_flights)
    WHERE month_start IS NOT NULL
    WINDOW
        earlier AS (ORDER BY month_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
        earlier_on_route AS (
            PARTITION BY route ORDER BY month_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        )
)
SELECT
    month_start,
    count(*) AS n_flights,
    sum(is_eligible)::BIGINT AS n_eligible,
    count(*) FILTER (falls_back) AS n_fallback,
    avg(forecast) AS mean_forecast,
    avg(pow(forecast - is_eligible, 2)) AS route_brier,
    avg(pow(global_forecast - is_eligible, 2)) AS global_brier
FROM forecasts
WHERE global_forecast IS NOT NULL
GROUP BY month_start
