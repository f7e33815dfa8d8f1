SELECT
    model,
    split,
    count(*) AS n_rows,
    count(*) - count(p) AS n_invalid,
    min(p) AS min_p,
    avg(p) AS mean_p,
    max(p) AS max_p,
    quantile_cont(p, 0.95) AS p95_p
FROM (SELECT *, CASE WHEN NOT isnan(p_delay) AND p_delay BETWEEN 0 AND 1 THEN p_delay END AS p FROM flight_scores)
GROUP BY model, split
