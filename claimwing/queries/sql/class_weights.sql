SELECT
    count(*) FILTER (is_eligible = 1) AS n_positive,
    count(*) FILTER (is_eligible = 0) AS n_negative,
    coalesce(n_negative / nullif(n_positive, 0), 1) AS positive_ratio_weight,
    count(*) / nullif(2 * n_positive, 0) AS balanced_positive_weight,
    count(*) / nullif(2 * n_negative, 0) AS balanced_negative_weight
FROM $build_features
WHERE split = 'train'
