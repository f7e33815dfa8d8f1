-- Every distinct score of a model and split, with the rows and positives at or above it.
SELECT
    model,
    split,
    p_delay AS threshold,
    sum(count(*)) OVER downwards::BIGINT AS n_flagged,
    sum(sum(positive)) OVER downwards::BIGINT AS true_positives,
    sum(count(*)) OVER whole AS n_rows,
    sum(sum(positive)) OVER whole AS n_positive,
    true_positives / n_flagged AS precision,
    coalesce(true_positives / nullif(n_positive, 0), 0) AS recall,
    2 * true_positives / (n_flagged + n_positive) AS f1
FROM $labelled_scores
GROUP BY model, split, p_delay
WINDOW whole AS (PARTITION BY model, split), downwards AS (PARTITION BY model, split ORDER BY p_delay DESC)
