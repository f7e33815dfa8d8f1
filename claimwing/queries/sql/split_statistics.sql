SELECT
    split,
    count(record_id) AS n_samples,
    count(*) FILTER (is_eligible = 1) AS n_positive,
    round_even(1000000 * n_positive / nullif(n_samples, 0), 0) / 10000 AS positive_rate_pct
FROM (VALUES ('train'), ('val'), ('test')) AS sets (split)
LEFT JOIN $build_features USING (split)
GROUP BY split
