"""Helpers for reading file streams and writing streams to a workspace."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimwing.sources.schemas import INPUT_TABLES, to_ddl
from claimwing.sources.tables import read_table, table_path, standardize_column_names
from claimwing.sources.workspace import Workspace

# Minimum number of micro-batches per replay. More are used as needed to keep each within the input size limit.
REPLAY_BATCHES = 3
REPLAY_BATCH_BYTES = 64 << 30

# Small row groups let Spark split the few files of a replayed micro-batch across many tasks.
_REPLAY_ROW_GROUP_BYTES = 4 << 20

# By default Spark ignores a new file whose timestamp is a week older than the newest that it has seen.
_MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream Parquet files from a directory with an input table's declared schema and standardized column names."""
    return _read_parquet_stream(
        spark, path, table, maxFilesPerTrigger=max_files_per_trigger
    )


def replay_table(
    workspace: Workspace,
    data_dir: str,
    table: str,
    columns: Sequence[str] = (),
    n_batches: int = REPLAY_BATCHES,
    batch_bytes: int = REPLAY_BATCH_BYTES,
) -> DataFrame:
    """Replay a whole input table in size-limited micro-batches, as in a backfill, optionally selecting `columns`.

    A table with enough files is streamed in place. One with fewer than `n_batches` is first copied into that many.
    """
    df = read_table(workspace.spark, data_dir, table)
    path = table_path(data_dir, table)
    df = df.select(*columns) if columns else df
    if len(df.inputFiles()) < max(n_batches, 2):
        with workspace.new_version(f"replays/{table}") as version:
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / n_batches)
            )
            writer.option("parquet.block.size", _REPLAY_ROW_GROUP_BYTES).parquet(
                version.path
            )
        df = workspace.spark.read.schema(df.schema).parquet(version.path)
        path = version.path
    n_bytes = (
        workspace.spark.read.format("binaryFile")
        .load(path)
        .agg(F.sum("length"))
        .first()[0]
    )
    stream_df = _read_parquet_stream(
        workspace.spark,
        path,
        table,
        maxBytesPerTrigger=min(batch_bytes, math.ceil(n_bytes / n_batches)),
    )
    return stream_df.select(*standardize_column_names(df).columns)


def for_each_batch(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Build an update-mode writer that calls `process_batch` on each micro-batch and checkpoints under `name`."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return writer.option("checkpointLocation", workspace.path(f"progress/{name}"))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _read_parquet_stream(
    spark: SparkSession, path: str, table: str, **rate_limit_options: int
) -> DataFrame:
    reader = spark.readStream.options(maxFileAge=_MAX_FILE_AGE, **rate_limit_options)
    return standardize_column_names(
        reader.schema(to_ddl(INPUT_TABLES[table])).parquet(path)
    )
