"""Column profiling: missing counts, distinct counts and value ranges, with a single scan of each column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from claimwing.operators.frames import (
    create_small_dataframe,
    union_all,
    replace_nan_with_null,
)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row count, missing count (null or NaN), exact distinct count and numeric range.

    Counts are pre-aggregated by column and value, so a frequent value shuffles only one row per task.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name in columns:
        columns_by_type.setdefault(
            _get_widest_type(df.schema[name].dataType), []
        ).append(name)
    counts_df = union_all(
        _count_values(df, names, dtype) for dtype, names in columns_by_type.items()
    )
    zero_counts_df = create_small_dataframe(
        df.sparkSession,
        [(name, 0, True, None) for name in columns],
        counts_df.schema.toNullable(),
    )
    n_rows = F.sum("n")
    n_missing = F.sum(F.when(F.col("is_missing"), F.col("n")))
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy("column_name")
        .agg(
            n_rows.alias("n_rows"),
            n_missing.alias("n_missing"),
            (n_missing == n_rows).alias("all_missing"),
            F.count_if(~F.col("is_missing")).alias("n_distinct"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def _get_widest_type(dtype: DataType) -> str:
    if isinstance(dtype, IntegralType):
        return "bigint"
    return "double" if isinstance(dtype, NumericType) else "string"


def _count_values(df: DataFrame, columns: list[str], dtype: str) -> DataFrame:
    widened_df = replace_nan_with_null(
        df.select(*[F.col(f"`{name}`").cast(dtype) for name in columns])
    )
    unpivoted_df = widened_df.unpivot([], None, "column_name", "value")
    numeric_value = F.lit(None) if dtype == "string" else F.col("value")
    return (
        unpivoted_df.groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
        .select(
            "column_name",
            "n",
            F.isnull("value").alias("is_missing"),
            numeric_value.cast("double").alias("number"),
        )
    )
