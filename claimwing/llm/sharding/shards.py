"""Assign documents to contiguous, size-balanced shards using only Spark SQL functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwing.llm.rows import row_key, text_or_empty, make_unique_column_name
from claimwing.llm.sharding.cuts import EDGES_PER_RANGE, plan_shards
from claimwing.operators.lookup import Lookup
from claimwing.operators.ordered import SEQUENCE_COLUMN, SLICE_COLUMN, sort_into_slices
from claimwing.session import materialize


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    *,
    zoom: int = EDGES_PER_RANGE,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard`, `slot` (consecutive index in the shard) and `row_key`.

    A row's size is the UTF-8 length of its text plus one separator byte. Rows with the same `group` (by default, the
    same text) always share a shard. Groups are ordered by their minimum id and split into contiguous ranges that
    minimize the size of the largest shard. Text is never shuffled, and even a single large group can be spread across
    tasks during row numbering.

    Null text is treated as empty, null groups form a single group, and null ids sort first. Duplicate rows each get
    their own slot. A group larger than the average shard size determines the shard capacity. Trailing shards stay
    empty if there are too few groups, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    text = text_or_empty()
    metadata_df = docs.select(
        row_key().alias("row_key"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        (F.unhex(F.sha2(text, 256)) if group is None else group).alias("group"),
    )
    indexed_df = materialize(
        _with_running_totals(_sort_by_group(materialize(metadata_df)))
    )
    n_groups, total_bytes = indexed_df.agg(
        F.count_if("opens_group"), F.sum("size")
    ).first()
    group_starts_df = indexed_df.filter("opens_group")
    start_offsets = sorted(
        set(
            plan_shards(
                group_starts_df, n_groups, total_bytes or 0, n_shards, zoom
            ).starts
        )
    )
    start_positions = dict(
        group_starts_df.filter(F.col("offset").isin(start_offsets))
        .select("offset", "position")
        .collect()
    )
    slot = (
        F.col("position")
        - F.lit([start_positions.get(start, 0) for start in start_offsets])[
            F.col("shard")
        ]
    )
    assigned_df = indexed_df.withColumn(
        "shard",
        _find_shard_for_offset(
            F.col("offset"), start_offsets, range(len(start_offsets))
        ),
    )
    return assigned_df.select(
        "row_key.doc_id", "size", "text_crc32", "shard", slot.alias("slot"), "row_key"
    )


def write_shards(docs: DataFrame, assignment_df: DataFrame, output_dir: str) -> None:
    """Write documents to a new Parquet directory partitioned by `shard`, using the output of `assign_shards`.

    Large shards are written by multiple tasks. Each file contains a sorted, contiguous range of slots.
    """
    key_col = make_unique_column_name(docs, "row_key")
    location_col = make_unique_column_name(docs, "place")
    locations_df = assignment_df.select(
        F.col("row_key").alias(key_col), F.struct("shard", "slot").alias(location_col)
    )
    assigned_df = (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(locations_df, key_col)
    )
    assigned_df = assigned_df.withColumns(
        {name: F.col(location_col)[name] for name in ("shard", "slot")}
    ).drop(key_col, location_col)
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _sort_by_group(df: DataFrame) -> DataFrame:
    group_stats_df = df.groupBy("group").agg(
        F.min("row_key.doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    first_id_lookup = Lookup.measure(
        materialize(group_stats_df.filter(F.col("n_rows") > 1).drop("n_rows"))
    )
    keyed_df = first_id_lookup.attach(df, ["group"], spread_by="row_key")
    keyed_df = keyed_df.withColumn("first_id", F.coalesce("first_id", "row_key.doc_id"))
    return sort_into_slices(keyed_df, ["first_id", "group", "row_key"])


def _with_running_totals(sliced_df: DataFrame) -> DataFrame:
    """Add exclusive running totals of rows (`position`), bytes (`offset`) and groups (`rank`).

    `opens_group` flags the first row of each group. Totals are computed within each sorted slice, then offset by the
    totals of the preceding slices.
    """
    group_key = F.struct("first_id", "group")
    row_window = Window.partitionBy(SLICE_COLUMN).orderBy(SEQUENCE_COLUMN)
    slice_window = Window.orderBy(SLICE_COLUMN)
    slice_stats_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("position"),
        F.sum("size").alias("offset"),
        F.count_distinct(group_key).alias("rank"),
        F.min(group_key).alias("first_group"),
        F.max(group_key).alias("last_group"),
    )
    slice_stats_df = slice_stats_df.withColumn(
        "group_before", F.lag("last_group").over(slice_window)
    )
    continues_group = F.col("first_group").eqNullSafe(F.col("group_before"))
    slice_stats_df = slice_stats_df.withColumn(
        "rank", F.col("rank") - continues_group.cast("long")
    )

    increments = {
        "position": F.lit(1),
        "offset": F.col("size"),
        "rank": F.col("opens_group").cast("long"),
    }
    slice_offsets = [
        (F.sum(name).over(slice_window) - F.col(name)).alias(name)
        for name in increments
    ]
    # There is one slice per shuffle partition, which bounds the size of the unpartitioned window and the broadcast.
    joined_df = sliced_df.join(
        F.broadcast(
            slice_stats_df.select(SLICE_COLUMN, "group_before", *slice_offsets)
        ),
        SLICE_COLUMN,
    )
    joined_df = joined_df.withColumn(
        "opens_group",
        ~group_key.eqNullSafe(
            F.coalesce(F.lag(group_key).over(row_window), "group_before")
        ),
    )
    running_totals = [
        (F.col(name) + F.sum(increment).over(row_window) - increment).alias(name)
        for name, increment in increments.items()
    ]
    return joined_df.select(
        "row_key", "size", "text_crc32", "opens_group", *running_totals
    )


def _find_shard_for_offset(
    offset: Column, start_offsets: Sequence[int], shards: range
) -> Column:
    """Build a binary search expression for the last shard in `shards` that starts at or before `offset`."""
    if len(shards) == 1:
        return F.lit(shards[0])
    left = shards[: len(shards) // 2]
    right = shards[len(shards) // 2 :]
    return F.when(
        offset < start_offsets[right[0]],
        _find_shard_for_offset(offset, start_offsets, left),
    ).otherwise(_find_shard_for_offset(offset, start_offsets, right))
