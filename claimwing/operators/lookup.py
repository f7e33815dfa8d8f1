"""Joins between a large, possibly skewed fact table and a lookup table with one or a few rows per key."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwing.functions.numeric import sum_or_zero
from claimwing.operators.frames import collect_bounded
from claimwing.session import get_shuffle_partitions

# Keys with at least this fraction of the rows are salted, so there are at most 1,000 hot keys.
HOT_KEY_SHARE = 0.001

# Below this row count, a key is never worth replicating its lookup rows to every task.
_MIN_HOT_ROWS = 100

_BYTES_PER_FIELD = 8


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table and its estimated size. Joins broadcast it up to the session's threshold and use salting above."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def measure(cls, df: DataFrame) -> Lookup:
        """Create a lookup with the estimated size of `df`. Every join rereads it, so store or materialize it first."""
        return cls(df, df.agg(estimate_total_bytes(df)).first()[0])

    @classmethod
    def measure_parts(
        cls, df: DataFrame, column: str, values: Sequence[str]
    ) -> dict[str, Lookup]:
        """Split `df` into one lookup per value of `column`. Each is sized, and therefore broadcast, independently."""
        sizes_df = df.groupBy(column).agg(estimate_total_bytes(df.drop(column)))
        bytes_by_value = dict(
            collect_bounded(sizes_df, len(values), f"values of {column}")
        )
        return {
            value: cls(
                df.filter(F.col(column) == value).drop(column),
                bytes_by_value.get(value, 0),
            )
            for value in values
        }

    def renamed(self, *columns: str) -> Lookup:
        """Return a copy with all columns renamed by position."""
        return Lookup(self.rows.toDF(*columns), self.n_bytes)

    def attach(
        self,
        fact_df: DataFrame,
        join_keys: Sequence[str],
        *,
        spread_by: Column | str,
        how: str = "left",
    ) -> DataFrame:
        """Join `fact_df` to the lookup on `join_keys`, using null-safe equality.

        `spread_by` is a high-cardinality column of `fact_df`, such as a row id. It is hashed to salt hot keys
        when the lookup is too large to broadcast.
        """
        if self.n_bytes <= get_broadcast_threshold(fact_df.sparkSession):
            return join_null_safe(fact_df, F.broadcast(self.rows), join_keys, how)
        return _salted_join(fact_df, self.rows, join_keys, spread_by, how)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes. A negative value means broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `join_keys` using null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of `df` in bytes."""
    row_bytes = F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            row_bytes += F.coalesce(
                F.octet_length(F.col(name).cast("string")), F.lit(0)
            )
    return sum_or_zero(row_bytes)


def _salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column | str,
    how: str,
) -> DataFrame:
    """Run a shuffle join that salts each hot key's fact rows and replicates its lookup rows for every salt."""
    n_salts = get_shuffle_partitions(fact_df.sparkSession)
    is_hot = _is_hot_key(fact_df, join_keys)
    fact_salt = F.when(
        is_hot, F.pmod(F.xxhash64(spread_by), F.lit(n_salts)).cast("int")
    ).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    salted_fact_df = fact_df.withColumn("_salt", fact_salt)
    salted_lookup_df = lookup_df.withColumn("_salt", lookup_salts)
    return join_null_safe(
        salted_fact_df, salted_lookup_df, [*join_keys, "_salt"], how
    ).drop("_salt")


def _is_hot_key(fact_df: DataFrame, join_keys: Sequence[str]) -> Column:
    key_hash = F.xxhash64(*join_keys)
    most_frequent = F.expr(f"approx_top_k(key, {round(1 / HOT_KEY_SHARE)})")
    total_rows, key_counts = (
        fact_df.select(key_hash.alias("key")).agg(F.count("*"), most_frequent).first()
    )
    return key_hash.isin(
        [
            key
            for key, n_rows in key_counts
            if n_rows >= max(HOT_KEY_SHARE * total_rows, _MIN_HOT_ROWS)
        ]
    )
