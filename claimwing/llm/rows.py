"""Helpers for applying row-level UDFs and per-document decisions to a corpus."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key() -> Column:
    """Build a key from `doc_id` and the text hash. Unlike the id alone, it is never null and only duplicates share it."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def python_value(cell: pa.Scalar) -> object:
    """Convert an Arrow scalar to a Python value. Invalid UTF-8, which Spark strings allow, is replaced with U+FFFD."""
    try:
        return cell.as_py()
    except UnicodeDecodeError:
        return cell.as_buffer().to_pybytes().decode(errors="replace")


def make_row_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap a row-level function as an Arrow UDF. Rows are transferred in batches and decoded one at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*map(python_value, row)) for row in zip(*columns, strict=True)],
            arrow_type,
        )

    # Mark the UDF nondeterministic so Spark does not inline it into filters on its result and evaluate it twice.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def with_derived_columns(
    df: DataFrame, expr: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate an expensive `expr` once per row, and add the columns that `derive` builds from the result."""
    temp_col = make_unique_column_name(df, "working")
    return (
        df.withColumn(temp_col, expr)
        .withColumns(dict(derive(F.col(temp_col))))
        .drop(temp_col)
    )


def with_decision(
    docs: DataFrame, decisions: DataFrame, decision_col: Column | str, output_col: str
) -> DataFrame:
    """Left join `decisions` on `row_key` and add `decision_col` as `output_col`, null for unmatched documents.

    The row key is the only join key, so texts are shuffled at most once and without skew.
    """
    key_col = make_unique_column_name(docs, "decided_key")
    value_col = make_unique_column_name(docs, "decided_value")
    decisions_by_key = decisions.groupBy(F.col("row_key").alias(key_col)).agg(
        F.max(decision_col).alias(value_col)
    )
    return (
        docs.join(decisions_by_key, row_key() == F.col(key_col), "left")
        .withColumn(output_col, F.col(value_col))
        .drop(key_col, value_col)
    )


def filter_and_deduplicate(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked `kept` in `decisions`, deduplicated by `row_key`."""
    key_col = make_unique_column_name(docs, "row_key")
    kept_keys = decisions.where("kept").select(F.col("row_key").alias(key_col))
    return (
        docs.withColumn(key_col, row_key())
        .join(kept_keys, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )
