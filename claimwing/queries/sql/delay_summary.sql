SELECT
    count(*) AS n_rows,
    count(delay) AS n_delays,
    avg(delay) AS mean_delay,
    quantile_cont(delay, 0.5) AS median_delay,
    quantile_cont(delay, 0.95) AS p95_delay,
    quantile_cont(delay, 0.99) AS p99_delay,
    count(*) FILTER (delay >= 180) AS n_eligible,
    coalesce(100.0 * n_eligible / nullif(n_delays, 0), 0) AS eligible_pct
FROM (SELECT CASE WHEN isfinite(arr_delay) THEN arr_delay END AS delay, airline_code FROM flights)
WHERE airline_code IN ('WN', 'NK', 'F9', 'G4')
