WITH bins AS (
    SELECT * FROM $calibration_table WHERE split = 'val'
), calibrated AS (
    SELECT scored.*, coalesce(bins.observed_rate, overall.rate) AS rate
    FROM $priced_scores AS scored
    JOIN (SELECT model, sum(n_positive) / sum(n_rows) AS rate FROM bins GROUP BY model) AS overall USING (model)
    LEFT JOIN bins ON bins.model = scored.model AND bins.bin = least(floor(10 * p_delay), 9) AND bins.n_rows >= 30
    WHERE has_distance AND route IS NOT NULL
)
SELECT
    model,
    route,
    count(*) AS n_flights,
    avg(p_delay) AS mean_p,
    avg(value) AS mean_ev,
    avg(rate) AS calibrated_p,
    avg(0.7 * rate * compensation_eur - ticket - 95.96) AS calibrated_ev
FROM calibrated
GROUP BY model, route
HAVING n_flights >= 10
