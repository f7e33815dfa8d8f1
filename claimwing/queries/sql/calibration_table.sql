SELECT
    model,
    split,
    least(floor(10 * p_delay), 9)::INT AS bin,
    count(*) AS n_rows,
    sum(positive)::BIGINT AS n_positive,
    avg(p_delay) AS mean_p,
    avg(positive) AS observed_rate,
    avg(pow(p_delay - positive, 2)) AS brier
FROM $labelled_scores
GROUP BY model, split, bin
