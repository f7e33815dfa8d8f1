WITH tuned AS (
    SELECT model, p_delay, positive, coalesce(threshold, 0.5) AS threshold
    FROM $labelled_scores
    LEFT JOIN (FROM $optimal_thresholds WHERE metric = 'f1') USING (model)
    WHERE split = 'test'
)
SELECT
    model,
    threshold,
    count(*) FILTER (p_delay >= threshold AND positive = 1) AS true_positives,
    count(*) FILTER (p_delay >= threshold AND positive = 0) AS false_positives,
    count(*) FILTER (p_delay < threshold AND positive = 1) AS false_negatives,
    count(*) FILTER (p_delay < threshold AND positive = 0) AS true_negatives,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision,
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM tuned
GROUP BY model, threshold
