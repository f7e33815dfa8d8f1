"""Deterministic random ordering, sampling and splitting.

Randomness comes from hashing a unique id with a seed. Unlike `rand`, it does not depend on how the rows are
ordered or partitioned, and a retried task produces the same values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from claimwing.operators.frames import collect_bounded, create_small_dataframe
from claimwing.operators.lookup import join_null_safe
from claimwing.operators.ordered import number_rows

# The top 16 bits of a 64-bit hash distribute rows evenly across 65,536 buckets.
_BUCKET_SHIFT = 48


def random_key(id_col: str, seed: int, namespace: str) -> Column:
    """Return a pseudorandom 64-bit sort key for each row. Keys in different namespaces are independent."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), id_col)


def sample_exactly(df: DataFrame, id_col: str, n: int, seed: int) -> DataFrame:
    """Sample `n` rows without replacement, or all rows if there are fewer. Each task emits only its local top `n`."""
    return df.orderBy(random_key(id_col, seed, "sample"), id_col).limit(n)


def with_permuted_columns(
    df: DataFrame, id_col: str, columns: Sequence[str], seed: int
) -> DataFrame:
    """Add a `donor` struct holding the `columns` of another random row. Each row is used as a donor exactly once.

    The rows are numbered in random order and shifted cyclically by one position, so the join is one-to-one.
    """
    numbered_df = number_rows(
        df, [], [random_key(id_col, seed, "donor"), id_col], "_seat"
    )
    next_position = F.when(F.col("_seat") < df.count(), F.col("_seat") + 1).otherwise(1)
    donors_df = numbered_df.select(
        next_position.alias("_seat"), F.struct(*columns).alias("donor")
    )
    return numbered_df.join(donors_df, "_seat").drop("_seat")


def assign_stratified_split(
    df: DataFrame,
    id_col: str,
    label_col: str,
    n_classes: int,
    fractions: Mapping[str, float],
    seed: int,
) -> Column:
    """Return a column of random split names, giving each split its fraction of every class to within one row.

    Only the random keys at the split boundaries are computed. The full rows are never shuffled.
    """
    key = random_key(id_col, seed, "split")
    keyed_df = df.select(
        F.col(label_col).alias("label"),
        key.alias("key"),
        F.shiftright(key, _BUCKET_SHIFT).alias("bucket"),
    )
    split_names = list(fractions)
    split_expr = F.lit(split_names[-1])
    for boundary in sorted(
        _find_split_boundaries(keyed_df, n_classes, list(fractions.values())),
        key=lambda row: -row.part,
    ):
        split_expr = F.when(
            F.col(label_col).eqNullSafe(boundary.label) & (key <= boundary.key),
            split_names[boundary.part],
        ).otherwise(split_expr)
    return split_expr


def _find_split_boundaries(
    keyed_df: DataFrame, n_classes: int, fractions: Sequence[float]
) -> list[Row]:
    """Find each class's maximum key in every split but the last, by locating its bucket and then its rank within it."""
    class_window = Window.partitionBy("label")
    bucket_counts_df = keyed_df.groupBy("label", "bucket").agg(F.count("*").alias("n"))
    bucket_counts_df = bucket_counts_df.withColumns(
        {
            "before": F.sum("n").over(class_window.orderBy("bucket")) - F.col("n"),
            "total": F.sum("n").over(class_window),
        }
    )
    positions_df = (
        bucket_counts_df.select(
            "*",
            F.posexplode(F.lit(list(accumulate(fractions[:-1])))).alias(
                "part", "share"
            ),
        )
        .withColumn(
            "place",
            F.round(F.col("share") * F.col("total")).cast("long") - F.col("before"),
        )
        .filter(F.col("place").between(1, F.col("n")))
        .select("label", "bucket", "part", "place")
    )
    max_boundaries = n_classes * len(fractions)
    targets_df = create_small_dataframe(
        keyed_df.sparkSession,
        collect_bounded(positions_df, max_boundaries, "class boundaries"),
        positions_df.schema,
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("label", "part").orderBy("key")
    )
    candidates_df = join_null_safe(
        keyed_df, F.broadcast(targets_df), ["label", "bucket"], "inner"
    )
    boundaries_df = candidates_df.withColumn("position", rank_in_bucket).filter(
        F.col("position") == F.col("place")
    )
    return collect_bounded(
        boundaries_df.select("label", "part", "key"), max_boundaries, "class boundaries"
    )
