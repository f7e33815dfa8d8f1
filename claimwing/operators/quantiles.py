"""Exact quantiles over groups of any size.

Spark's exact `percentile` collects all distinct values of a group in one task. This module instead counts the
values, ranks them slice by slice, and selects the two on either side of a quantile with a regular aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwing.functions.numeric import sum_or_zero
from claimwing.operators.lookup import Lookup
from claimwing.operators.ordered import (
    SLICE_COLUMN,
    estimate_range_boundaries,
    with_running_totals,
    with_slice,
)
from claimwing.session import materialize


def ranked_values(rows: DataFrame, groups: Sequence[str], value: Column) -> DataFrame:
    """Count and rank each group's distinct values in a single scan of `rows`.

    The result has `value`, its count `n`, `running_n` and `total_n`. Null values get a row with a count but no
    rank. Group the result again and summarise it with this module's aggregate functions.
    """
    counts_df = materialize(
        rows.groupBy(*groups, value.cast("double").alias("value")).agg(
            F.count("*").alias("n")
        )
    )
    non_null_df = counts_df.filter(F.col("value").isNotNull())
    ranked_df = with_running_totals(
        non_null_df,
        groups,
        "value",
        ["n"],
        estimate_range_boundaries(non_null_df, "value"),
    )
    return ranked_df.unionByName(
        counts_df.filter(F.col("value").isNull()), allowMissingColumns=True
    )


def ranked_near(
    rows: DataFrame, groups: Sequence[str], value: Column, quantiles: Sequence[float]
) -> DataFrame:
    """Return `ranked_values` output valid only for counts, means and the given `quantiles`. Scans `rows` four times.

    Intended for high-cardinality values. Only slices that contain a requested quantile are shuffled per value;
    every other slice is aggregated to a single row holding its mean.
    """
    values_df = rows.select(*groups, value.cast("double").alias("value"))
    sliced_df = with_slice(
        values_df, "value", estimate_range_boundaries(values_df, "value")
    )
    keys = [*groups, SLICE_COLUMN]
    slice_stats_df = materialize(_rank_slices(sliced_df, groups))

    n = F.col("n")
    running_n = F.col("running_n")
    contains_quantile = F.lit(False)
    for position in map(_quantile_position, quantiles):
        contains_quantile |= (
            (running_n > F.floor(position)) & (running_n - n <= F.ceil(position))
        ).eqNullSafe(True)
    slice_lookup = Lookup.measure(
        slice_stats_df.filter(contains_quantile).select(
            *keys, (running_n - n).alias("running_n"), "total_n"
        )
    )
    ranked_df = (
        slice_lookup.attach(sliced_df, keys, spread_by="value", how="inner")
        .groupBy(*keys, "running_n", "total_n", "value")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "running_n",
            running_n + F.sum(n).over(Window.partitionBy(*keys).orderBy("value")),
        )
    )
    return (
        slice_stats_df.filter(~contains_quantile)
        .unionByName(ranked_df)
        .drop(SLICE_COLUMN)
    )


def count_where(condition: Column) -> Column:
    """Aggregate ranked values to the number of original rows that meet `condition`."""
    return sum_or_zero(F.when(condition, F.col("n")))


def mean_of(value: Column) -> Column:
    """Aggregate ranked values to the mean of `value` over the original rows, ignoring nulls."""
    return F.try_divide(F.sum(value * F.col("n")), count_where(value.isNotNull()))


def quantile(q: float) -> Column:
    """Aggregate ranked values to the quantile `q`, interpolating at position q * (n - 1) of the sorted values."""
    position = _quantile_position(q)
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _rank_slices(sliced_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    is_not_null = F.col("value").isNotNull()
    group_window = Window.partitionBy(*groups)
    n_non_null = F.sum(F.when(is_not_null, F.col("n")))
    # Clamp the mean so that rounding error cannot push it past a value in an adjacent slice.
    mean = F.least(F.greatest(F.avg("value"), F.min("value")), F.max("value"))
    ranks = {
        "running_n": n_non_null.over(group_window.orderBy(SLICE_COLUMN)),
        "total_n": n_non_null.over(group_window),
    }
    slice_stats_df = sliced_df.groupBy(*groups, SLICE_COLUMN).agg(
        mean.alias("value"), F.count("*").alias("n")
    )
    return slice_stats_df.withColumns(
        {name: F.when(is_not_null, rank) for name, rank in ranks.items()}
    )


def _quantile_position(q: float) -> Column:
    return (F.col("total_n") - 1) * q


def _value_at(position: Column) -> Column:
    return F.min(F.when(F.col("running_n") > position, F.col("value")))
