"""Helpers for columns and for small DataFrames of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from claimwing.errors import InvalidInputError
from claimwing.functions.numeric import nan_to_null


def get_present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the `columns` that are present in `df`, in the order given."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def get_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the `columns` that are missing from `df`, in the order given."""
    available = set(df.columns)
    return [name for name in columns if name not in available]


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise `InvalidInputError` if any of `columns` is missing. `description` identifies `df` in the message."""
    if missing := get_missing_columns(df, columns):
        raise InvalidInputError(
            f"{description} lacks the required columns: {', '.join(missing)}"
        )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {
            name: nan_to_null(f"`{name}`")
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model's vocabulary. Raise rather than truncate if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise InvalidInputError(
            f"Expected at most {max_rows:,} {description}, but there are more."
        )
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that downstream jobs need no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows, strict=True)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names=struct_type.names),
        struct_type,
    )
