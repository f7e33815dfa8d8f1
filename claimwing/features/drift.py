"""Feature distribution drift between the training split and the holdout splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.config import SPLITS, TEST, TRAIN, VAL
from claimwing.features.columns import CATEGORY_INDEX_COLUMNS, NUMERIC_FEATURES
from claimwing.features.split import in_split
from claimwing.operators.frames import get_present_columns
from claimwing.operators.ordered import estimate_range_boundaries, with_running_totals
from claimwing.session import materialize

_HOLDOUT_SPLITS = (VAL, TEST)


def compute_feature_drift(features: DataFrame) -> DataFrame:
    """Compute per-feature drift from the training split to each non-empty holdout split of a persisted table.

    `drift` is the exact Kolmogorov-Smirnov distance for numeric features and the total variation distance for
    categorical features. Nulls are excluded from it and reported separately as fractions.
    """
    numeric_counts = materialize(
        _tallies(features, get_present_columns(features, NUMERIC_FEATURES), "double")
    )
    category_counts = materialize(
        _tallies(
            features, get_present_columns(features, CATEGORY_INDEX_COLUMNS), "string"
        )
    )
    non_null_counts = [
        F.sum(F.when(F.isnotnull("value"), F.col(split)).otherwise(0)).alias(
            f"n_{split}"
        )
        for split in SPLITS
    ]
    totals = (
        numeric_counts.withColumn("value", F.col("value").cast("string"))
        .union(category_counts)
        .groupBy("feature")
    )
    totals = materialize(
        totals.agg(
            *non_null_counts, *[F.sum(split).alias(f"rows_{split}") for split in SPLITS]
        )
    )

    cumulative = numeric_counts.dropna(subset="value")
    cumulative = with_running_totals(
        cumulative,
        ["feature"],
        "value",
        SPLITS,
        estimate_range_boundaries(cumulative, "value"),
    )
    ks_distances = cumulative.groupBy("feature").agg(
        *[
            F.max(_abs_proportion_diff(s, "running_", "total_")).alias(s)
            for s in _HOLDOUT_SPLITS
        ]
    )
    # The totals have one row per feature, so they are safe to broadcast.
    categories = category_counts.dropna(subset="value").join(
        F.broadcast(totals), "feature"
    )
    tv_distances = categories.groupBy("feature").agg(
        *[
            (F.sum(_abs_proportion_diff(s, "", "n_")) / 2).alias(s)
            for s in _HOLDOUT_SPLITS
        ]
    )
    drift_df = totals.join(ks_distances.union(tv_distances), "feature", "left")
    return drift_df.select(
        F.inline(F.array(*map(_build_drift_struct, _HOLDOUT_SPLITS)))
    ).filter(F.isnotnull("split_null_share"))


def _tallies(features: DataFrame, columns: list[str], data_type: str) -> DataFrame:
    typed_df = features.select(
        "split", *[F.col(name).cast(data_type) for name in columns]
    )
    grouped = typed_df.unpivot("split", columns, "feature", "value").groupBy(
        "feature", "value"
    )
    return grouped.agg(*[F.count_if(in_split(split)).alias(split) for split in SPLITS])


def _abs_proportion_diff(split: str, count_prefix: str, total_prefix: str) -> Column:
    return F.abs(
        F.try_divide(count_prefix + TRAIN, total_prefix + TRAIN)
        - F.try_divide(count_prefix + split, total_prefix + split)
    )


def _build_drift_struct(split: str) -> Column:
    def null_fraction(split_name: str) -> Column:
        return F.try_divide(
            F.col(f"rows_{split_name}") - F.col(f"n_{split_name}"), f"rows_{split_name}"
        )

    return F.struct(
        F.lit(split).alias("split"),
        "feature",
        F.col(f"n_{TRAIN}").alias("n_train"),
        F.col(f"n_{split}").alias("n_split"),
        null_fraction(TRAIN).alias("train_null_share"),
        null_fraction(split).alias("split_null_share"),
        F.when(F.col(split) > 1, 1.0).otherwise(F.col(split)).alias("drift"),
    )
