SELECT model, metric, threshold, metric_value, n_flagged
FROM $score_curves UNPIVOT (metric_value FOR metric IN (f1, precision, recall))
WHERE split = 'val'
QUALIFY row_number() OVER (PARTITION BY model, metric ORDER BY metric_value DESC, threshold) = 1
