"""Approximate AUCs from a score histogram, with a guaranteed error bound.

Exact AUCs shuffle every distinct score, while a histogram shuffles only a bounded number of bins per group and
task. Binning loses the order of rows within a bin, so the best-case and worst-case orderings bound the error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwing.config import LABEL
from claimwing.evaluation.curves import compute_ranking_metrics, roc_area
from claimwing.operators.lookup import Lookup
from claimwing.session import materialize

AREA_TOLERANCE = 0.005
SCORE_BINS = 2**14


def estimate_ranking_metrics(
    scores: DataFrame,
    group_cols: Sequence[str],
    row_id_col: str,
    tolerance: float = AREA_TOLERANCE,
) -> DataFrame:
    """Approximate `compute_ranking_metrics` for groups with both classes, keeping each AUC within `tolerance`.

    Falls back to exact computation for groups whose scores are concentrated in too few bins to meet the tolerance.
    """
    estimates = materialize(_estimate_binned_metrics(scores, group_cols))
    is_within_tolerance = F.col("max_error") <= tolerance
    accepted_estimates = estimates.filter(is_within_tolerance).drop("max_error")
    fallback_groups = estimates.filter(~is_within_tolerance).select(*group_cols)
    if fallback_groups.isEmpty():
        return accepted_estimates
    fallback_scores = Lookup.measure(fallback_groups).attach(
        scores, group_cols, spread_by=row_id_col, how="left_semi"
    )
    return accepted_estimates.unionByName(
        compute_ranking_metrics(
            materialize(fallback_scores.select(*group_cols, "p_delay", LABEL)),
            group_cols,
        )
    )


def _estimate_binned_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    rows = F.col("rows")
    positives = F.col("positives")
    is_tie = F.col("is_tie")
    descending_window = Window.partitionBy(*group_cols).orderBy(F.desc("bin"))
    bins = (
        scores.groupBy(*group_cols, F.floor(F.col("p_delay") * SCORE_BINS).alias("bin"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(LABEL).alias("positives"),
            (F.min("p_delay") == F.max("p_delay")).alias("is_tie"),
        )
        .withColumns(
            {
                "running_rows": F.sum(rows).over(descending_window),
                "running_positives": F.sum(positives).over(descending_window),
            }
        )
    )
    precision, precision_error = _estimate_bin_precision()
    unordered_pairs = F.sum(
        F.when(is_tie, 0.0).otherwise(positives.cast("double") * (rows - positives))
    )
    roc_error = F.try_divide(
        unordered_pairs / 2, F.sum(positives).cast("double") * F.sum(rows - positives)
    )
    pr_error = F.try_divide(F.sum(positives * precision_error), F.sum(positives))
    estimates = bins.groupBy(*group_cols).agg(
        F.sum(rows).alias("n_rows"),
        F.sum(positives).alias("n_positive"),
        roc_area().alias("auc_roc"),
        F.try_divide(F.sum(positives * precision), F.sum(positives)).alias("auc_pr"),
        F.greatest(roc_error, pr_error).alias("max_error"),
    )
    return estimates.filter(F.col("auc_roc").isNotNull())


def _estimate_bin_precision() -> tuple[Column, Column]:
    """Return the midpoint of the best-case and worst-case precision at a bin's positives, and its error bound."""
    negatives = F.col("rows") - F.col("positives")
    true_positives = F.col("running_positives")
    predicted_positives = F.col("running_rows")
    other_positives = F.col("positives") - 1
    upper = F.when(F.col("is_tie"), true_positives / predicted_positives).otherwise(
        F.try_divide(true_positives, predicted_positives - negatives)
    )
    lower = F.when(F.col("is_tie"), true_positives / predicted_positives).otherwise(
        (true_positives - other_positives) / (predicted_positives - other_positives)
    )
    return (upper + lower) / 2, (upper - lower) / 2
