WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model ORDER BY p_delay)
            + (count(*) OVER (PARTITION BY model, p_delay) - 1) / 2 AS mid_rank,
        avg(positive) OVER (PARTITION BY model ORDER BY p_delay DESC) AS precision_here
    FROM $labelled_scores
    WHERE split = 'test'
), measured AS (
    SELECT
        model,
        count(*) AS n_rows,
        sum(positive) AS n_positive,
        count(*) FILTER (p_delay >= 0.5) AS n_flagged,
        count(*) FILTER (p_delay >= 0.5 AND positive = 1) AS hits,
        (sum(mid_rank * positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * (n_rows - n_positive), 0)
            AS auc_roc,
        avg(precision_here) FILTER (positive = 1) AS auc_pr,
        coalesce(2 * hits / nullif(n_flagged + n_positive, 0), 0) AS f1,
        coalesce(hits / nullif(n_flagged, 0), 0) AS precision,
        coalesce(hits / nullif(n_positive, 0), 0) AS recall,
        avg(-ln(least(greatest(if(positive = 1, p_delay, 1 - p_delay), pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
    FROM ranked
    GROUP BY model
), rounded AS (
    SELECT model, n_rows, round_even(10000 * COLUMNS(* EXCLUDE (model, n_rows, n_positive, n_flagged, hits)), 0) / 10000
    FROM measured
)
SELECT *, row_number() OVER (ORDER BY auc_pr DESC NULLS LAST, model)::INT AS rank_no
FROM rounded
