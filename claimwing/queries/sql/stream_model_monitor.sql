WITH dated AS (
    SELECT *, coalesce(NOT isnan(p_delay) AND p_delay BETWEEN 0 AND 1 AND NOT isnan(delay_minutes), false) AS usable
    FROM flight_scores
    WHERE flight_date IS NOT NULL
)
SELECT
    model,
    date_trunc('week', flight_date)::DATE AS week_start,
    count(*) FILTER (NOT usable) AS n_unusable,
    count(*) FILTER (usable AND p_delay >= 0.5 AND delay_minutes >= 180) AS true_positives,
    count(*) FILTER (usable AND p_delay >= 0.5 AND delay_minutes < 180) AS false_positives,
    count(*) FILTER (usable AND p_delay < 0.5 AND delay_minutes >= 180) AS false_negatives,
    count(*) FILTER (usable AND p_delay < 0.5 AND delay_minutes < 180) AS true_negatives,
    avg(p_delay) FILTER (usable) AS mean_p,
    avg((delay_minutes >= 180)::INT) FILTER (usable) AS observed_rate
FROM dated
GROUP BY model, week_start
