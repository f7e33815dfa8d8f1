SELECT
    model,
    month_start,
    count(*) AS n_flights,
    count(*) FILTER (value > 0) AS n_bought,
    count(*) FILTER (value > 0 AND delay_minutes >= 180) AS n_delayed,
    sum(greatest(value, 0)) AS expected_profit,
    sum(if(value > 0, if(delay_minutes >= 180, 0.7 * compensation_eur, 0) - ticket - 95.96, 0))::DOUBLE
        AS realized_profit,
    sum(realized_profit) OVER (PARTITION BY model ORDER BY month_start) AS running_profit
FROM (SELECT *, date_trunc('month', flight_date)::DATE AS month_start FROM $priced_scores)
WHERE has_distance AND month_start IS NOT NULL AND NOT isnan(delay_minutes)
GROUP BY model, month_start
