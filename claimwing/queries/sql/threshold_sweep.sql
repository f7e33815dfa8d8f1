SELECT
    model, threshold, n_flagged, true_positives, precision, recall, f1,
    row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold) = 1 AS is_best
FROM $score_curves
WHERE split = 'test'
