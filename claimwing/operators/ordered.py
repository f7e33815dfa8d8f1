"""Running totals and row numbers over groups of any size.

An ordered window processes each group in a single task. These operators instead range-partition the rows into
slices of similar size. Each slice is processed independently and then offset by the totals of the preceding
slices. Computing the offsets takes only one row per group and slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwing.config import SEED
from claimwing.operators.lookup import Lookup
from claimwing.session import materialize, get_shuffle_partitions

SLICE_COLUMN = "_slice"
SEQUENCE_COLUMN = "_sequence"

# Slices are hashed to shuffle partitions, so using several per partition balances the partition sizes.
_SLICES_PER_PARTITION = 4

# With this many samples per slice, slice sizes vary by about 10%.
_SAMPLES_PER_SLICE = 100


def estimate_range_boundaries(df: DataFrame, value_col: str) -> list[float]:
    """Estimate boundaries that split a numeric column into slices of similar size, even if its distribution is skewed.

    The boundaries only affect load balancing, never the results. As in Spark's range partitioner, they are
    estimated from a random sample whose size does not grow with the row count.
    """
    n_rows = df.count()
    n_slices = min(
        _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        n_rows // _SAMPLES_PER_SLICE,
    )
    if n_slices < 2:
        return []
    sample_df = df.select(value_col).sample(
        _SAMPLES_PER_SLICE * n_slices / n_rows, seed=SEED
    )
    probabilities = [i / n_slices for i in range(1, n_slices)]
    return sorted(
        set(
            sample_df.approxQuantile(
                value_col, probabilities, relativeError=0.1 / n_slices
            )
        )
    )


def with_slice(df: DataFrame, value_col: str, cuts: Sequence[float]) -> DataFrame:
    """Add `SLICE_COLUMN`, the number of boundaries in `cuts` at or below `value_col`. Nulls go to slice -1."""
    splits = [
        -math.inf,
        *([boundary for boundary in cuts if math.isfinite(boundary)] or [0.0]),
        math.inf,
    ]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=SLICE_COLUMN
    ).transform(df)
    return bucketed_df.withColumn(
        SLICE_COLUMN, F.coalesce(F.col(SLICE_COLUMN).cast("int"), F.lit(-1))
    )


def with_running_totals(
    counts_df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    counts: Sequence[str],
    cuts: Sequence[float],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add the inclusive cumulative sum `running_X` and the group total `total_X` for each column X in `counts`.

    `counts_df` must have one row per combination of `groups` and `value_col`, with no nulls in those columns.
    """
    sliced_df = with_slice(counts_df, value_col, cuts)
    direction = F.desc if descending else F.asc

    group_window = Window.partitionBy(*groups)
    cumulative_window = group_window.orderBy(direction(SLICE_COLUMN))
    offsets_df = (
        sliced_df.groupBy(*groups, SLICE_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in counts])
        .select(
            *groups,
            SLICE_COLUMN,
            *[
                (F.sum(name).over(cumulative_window) - F.col(name)).alias(
                    f"_before_{name}"
                )
                for name in counts
            ],
            *[F.sum(name).over(group_window).alias(f"total_{name}") for name in counts],
        )
    )
    slice_window = (
        Window.partitionBy(*groups, SLICE_COLUMN)
        .orderBy(direction(value_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Apply the window first so that the join can reuse its partitioning and sort order.
    totals_df = sliced_df.withColumns(
        {f"running_{name}": F.sum(name).over(slice_window) for name in counts}
    )
    totals_df = totals_df.join(offsets_df, [*groups, SLICE_COLUMN])
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.col(f"_before_{name}")
        for name in counts
    }
    return totals_df.withColumns(running_totals).drop(
        SLICE_COLUMN, *[f"_before_{name}" for name in counts]
    )


def sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort by columns of any type, adding `SLICE_COLUMN` (partition id) and `SEQUENCE_COLUMN` (order within it).

    Spark picks range boundaries by sampling, so the result is materialized to keep them stable across reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                SEQUENCE_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )


def number_rows(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order_by`, which must have no ties."""
    return number_slices(sort_into_slices(df, [*groups, *order_by]), groups, output_col)


def number_slices(
    sliced_df: DataFrame, groups: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `SLICE_COLUMN` and `SEQUENCE_COLUMN`.

    That order must be stable across scans. Gaps in a slice's sequence carry over to the row numbers.
    """
    keys = [*groups, SLICE_COLUMN]
    bounds_df = sliced_df.groupBy(*keys).agg(
        F.min(SEQUENCE_COLUMN).alias("first"), F.max(SEQUENCE_COLUMN).alias("last")
    )
    slice_length = F.col("last") - F.col("first") + 1
    last_row_number = F.sum(slice_length).over(
        Window.partitionBy(*groups).orderBy(SLICE_COLUMN)
    )
    offset_lookup = Lookup.measure(
        materialize(
            bounds_df.select(*keys, (last_row_number - F.col("last")).alias(output_col))
        )
    )
    joined_df = offset_lookup.attach(sliced_df, keys, spread_by=SEQUENCE_COLUMN)
    return joined_df.withColumn(
        output_col, F.col(output_col) + F.col(SEQUENCE_COLUMN)
    ).drop(SLICE_COLUMN, SEQUENCE_COLUMN)
