SELECT
    model,
    threshold,
    true_positives,
    n_flagged - true_positives AS false_positives,
    true_positives / nullif(n_positive, 0) AS tpr,
    false_positives / nullif(n_rows - n_positive, 0) AS fpr
FROM $score_curves
WHERE split = 'test'
