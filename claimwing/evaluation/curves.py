"""Exact ROC and precision-recall curves, and the areas under them.

All metrics derive from the score curve, which has one row per group and distinct score. Scores are never
binned, and each group is range-partitioned so that a task processes only a slice of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.config import LABEL
from claimwing.functions.numeric import deterministic_sum
from claimwing.operators.ordered import estimate_range_boundaries, with_running_totals


def count_by_score(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count `rows` and `positives` per group and distinct score, returning the score as `threshold`."""
    return scores.groupBy(*group_cols, F.col("p_delay").alias("threshold")).agg(
        F.count("*").alias("rows"), F.sum(LABEL).alias("positives")
    )


def build_score_curve(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Extend `count_by_score` with cumulative counts at or above each threshold and with group totals.

    Adds `running_rows`, `running_positives`, `total_rows` and `total_positives`. `scores` is scanned three
    times, and its grouping columns must not be null.
    """
    return build_curve_from_counts(
        count_by_score(scores, group_cols),
        group_cols,
        estimate_range_boundaries(scores, "p_delay"),
    )


def build_curve_from_counts(
    score_counts: DataFrame, group_cols: Sequence[str], cuts: Sequence[float]
) -> DataFrame:
    """Build the score curve from pre-aggregated counts, range-partitioning the thresholds at `cuts`."""
    return with_running_totals(
        score_counts,
        group_cols,
        "threshold",
        ["rows", "positives"],
        cuts,
        descending=True,
    )


def roc_area() -> Column:
    """Aggregate a curve to ROC AUC: the probability that a positive outscores a negative, counting ties as half."""
    negatives = F.col("rows") - F.col("positives")
    concordant_pairs = F.sum(
        negatives * (F.col("running_positives") - F.col("positives") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum(negatives)
    )


def average_precision() -> Column:
    """Aggregate a curve to average precision: the mean of the precision at each positive's score."""
    return _mean_over_positives(F.col("running_positives") / F.col("running_rows"))


def trapezoid_pr_area() -> Column:
    """Aggregate a curve to precision-recall AUC using the trapezoidal rule, starting at precision 1."""
    previous_precision = F.try_divide(
        F.col("running_positives") - F.col("positives"),
        F.col("running_rows") - F.col("rows"),
    )
    precision = F.col("running_positives") / F.col("running_rows")
    return _mean_over_positives(
        (F.coalesce(previous_precision, F.lit(1.0)) + precision) / 2
    )


def compute_ranking_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return `n_rows`, `n_positive`, `auc_roc` and `auc_pr` per group; an AUC is null if a required class is absent."""
    return (
        build_score_curve(scores, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum("positives").alias("n_positive"),
            roc_area().alias("auc_roc"),
            average_precision().alias("auc_pr"),
        )
    )


def compute_roc_points(curve: DataFrame) -> DataFrame:
    """Return every point on each model's ROC curve."""
    false_positives = F.col("running_rows") - F.col("running_positives")
    return curve.select(
        "model",
        "threshold",
        F.col("running_positives").alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide("running_positives", "total_positives").alias("tpr"),
        F.try_divide(
            false_positives, F.col("total_rows") - F.col("total_positives")
        ).alias("fpr"),
    )


def compute_curve_areas(curve: DataFrame) -> DataFrame:
    """Return each model's trapezoidal ROC and PR areas, and the base rate (a random classifier's precision)."""
    return curve.groupBy("model").agg(
        F.count("*").alias("n_points"),
        roc_area().alias("roc_area"),
        trapezoid_pr_area().alias("pr_area"),
        (F.sum("positives") / F.sum("rows")).alias("base_rate"),
    )


def _mean_over_positives(value: Column) -> Column:
    """Average `value` over positives with an order-independent sum, so identical curves get identical areas."""
    return F.try_divide(
        deterministic_sum(value * F.col("positives")), F.sum("positives")
    )
