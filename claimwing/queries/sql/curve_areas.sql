WITH points AS (
    SELECT *, (n_flagged - true_positives) / nullif(n_rows - n_positive, 0) AS fpr
    FROM $score_curves
    WHERE split = 'test'
), strips AS (
    SELECT
        *,
        (fpr - lag(fpr, 1, 0) OVER along) * (recall + lag(recall, 1, 0) OVER along) / 2 AS roc_strip,
        (recall - lag(recall, 1, 0) OVER along) * (precision + lag(precision, 1, 1) OVER along) / 2 AS pr_strip
    FROM points
    WINDOW along AS (PARTITION BY model ORDER BY threshold DESC)
)
SELECT
    model,
    count(*) AS n_points,
    sum(roc_strip) FILTER (n_positive > 0) AS roc_area,
    sum(pr_strip) FILTER (n_positive > 0) AS pr_area,
    any_value(n_positive / n_rows) AS base_rate
FROM strips
GROUP BY model
