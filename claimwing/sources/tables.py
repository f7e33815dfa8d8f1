"""Readers for the input tables in a data directory, each a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwing.sources.schemas import INPUT_TABLES, COLUMN_RENAMES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data directory."""
    return read_table_at(spark, table_path(data_dir, name), name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of the input table `name`."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(path)


def standardize_column_names(raw_df: DataFrame) -> DataFrame:
    """Rename raw flight columns to the standardized names used by all jobs."""
    return raw_df.withColumnsRenamed(COLUMN_RENAMES)
