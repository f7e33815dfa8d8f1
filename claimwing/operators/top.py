"""Deduplication by key and top-N selection per group.

Each task reduces its rows before the shuffle, so a heavily skewed group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the lowest `order_col`. Null keys are equal; tied rows must be exact duplicates.

    If all non-key columns are numeric, Spark can use hash aggregation. Otherwise it has to sort the rows.
    """
    non_key_fields = [field for field in df.schema if field.name not in keys]
    if all(isinstance(field.dataType, NumericType) for field in non_key_fields):
        deduplicated_df = df.groupBy(*keys).agg(
            *[
                F.min_by(f"`{field.name}`", order_col).alias(field.name)
                for field in non_key_fields
            ]
        )
    else:
        deduplicated_df = top_n_per_group(
            df, prefix_keys_with_hash(keys), [order_col], 1, name="_position"
        )
    return deduplicated_df.select(*[f"`{name}`" for name in df.columns])


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    name: str = "rank_no",
) -> DataFrame:
    """Return each group's first `n` rows sorted by `order_by`, with a 1-based row number in the column `name`.

    Spark plans a rank filter as a window group limit on both sides of the shuffle, so each task emits at most `n`
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)


def prefix_keys_with_hash(keys: Sequence[str]) -> list[Column | str]:
    """Prefix grouping keys with their hash. The groups are unchanged, but most sort comparisons need only the hash."""
    return [F.xxhash64(*keys), *keys]
