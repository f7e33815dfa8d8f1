WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model, route ORDER BY p_delay)
            + (count(*) OVER (PARTITION BY model, route, p_delay) - 1) / 2 AS mid_rank,
        avg(positive) OVER (PARTITION BY model, route ORDER BY p_delay DESC) AS precision_here
    FROM $labelled_scores
    WHERE split = 'test' AND route IS NOT NULL
)
SELECT
    model,
    route,
    count(*) AS n_rows,
    sum(positive)::BIGINT AS n_positive,
    (sum(mid_rank * positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * (n_rows - n_positive), 0)
        AS auc_roc,
    avg(precision_here) FILTER (positive = 1) AS auc_pr
FROM ranked
GROUP BY model, route
HAVING n_rows >= 10
