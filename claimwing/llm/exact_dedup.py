"""Exact deduplication by a tree merge of sorted digest runs, using only Spark SQL functions.

Each input partition is a node in a binomial tree and starts with sorted runs of its own digests. At each level,
`fan_in` adjacent nodes exchange and merge their runs, keeping the minimum ID and row count for each text. A merge
therefore receives at most `fan_in` entries per text, regardless of how many duplicates it has.

A plain tree merge would collect all digests at the root. Instead, each node holds one run per hash bucket (the `lane`
column), and each level splits every bucket `fan_in` ways. This keeps run lengths stable and makes the last level as
parallel as the first.

To guard against hash collisions, IDs are merged only when the SHA-256 digest, the byte length and an independent
secondary hash (the `witness` column) all match.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.errors import InvalidInputError
from claimwing.llm.rows import filter_and_deduplicate, row_key, text_or_empty
from claimwing.operators.lookup import Lookup
from claimwing.session import materialize

FAN_IN = 8
RUN_LENGTH = 256

DEDUP_KEY_COLUMNS = ("digest", "n_bytes", "witness")

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_exact_copies(
    docs: DataFrame,
    *,
    fan_in: int = FAN_IN,
    run_length: int = RUN_LENGTH,
    compare_texts: bool = True,
) -> DataFrame:
    """Group exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_key` per row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. The smallest
    ID in each group is kept. If `compare_texts` is true, the texts of all duplicates are re-read and compared, and a
    mismatch fails the job. Otherwise, no text is shuffled.

    Null text is treated as empty, and texts are hashed in full regardless of length. Duplicate rows each count towards
    the group size and get the same result. A null ID is kept only if its group has no non-null ID. Empty input
    produces empty output.
    """
    text = F.col("text")
    fingerprints_df = materialize(
        _normalise_texts(docs).select(
            "row_key",
            F.col("row_key.doc_id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            F.xxhash64(text).alias("witness"),
            F.spark_partition_id().alias("node"),
        )
    )
    duplicate_groups_df = materialize(
        merge_runs(fingerprints_df, fan_in, run_length).filter(F.col("group_size") > 1)
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    results_df = (
        Lookup.measure(duplicate_groups_df)
        .attach(fingerprints_df, DEDUP_KEY_COLUMNS, spread_by="doc_id")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "row_key",
        )
    )
    if compare_texts:
        results_df = materialize(results_df)
        validate_duplicate_texts(docs, results_df)
    return results_df


def drop_exact_duplicates(docs: DataFrame, *, compare_texts: bool = True) -> DataFrame:
    """Return one row per `find_exact_copies` group, preserving its original columns and text."""
    return filter_and_deduplicate(
        docs, find_exact_copies(docs, compare_texts=compare_texts)
    )


def merge_runs(fingerprints_df: DataFrame, fan_in: int, run_length: int) -> DataFrame:
    """Reduce rows of `node`, `doc_id` and `DEDUP_KEY_COLUMNS` to one row per key, with `keep_id` and `group_size`."""
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of at least 2.")
    max_node_id, max_node_rows = (
        fingerprints_df.groupBy("node")
        .count()
        .agg(F.max("node"), F.max("count"))
        .first()
    )
    n_buckets = math.ceil((max_node_rows or 1) / run_length)
    runs_df = _build_initial_runs(fingerprints_df, n_buckets)
    while max_node_id:
        runs_df = _merge_level(runs_df, n_buckets, fan_in)
        max_node_id = max_node_id // fan_in
        n_buckets = n_buckets * fan_in
    return runs_df.select(F.inline("run")).select("identity.*", "keep_id", "group_size")


def validate_duplicate_texts(docs: DataFrame, results_df: DataFrame) -> None:
    """Raise if a duplicate group contains different texts. Each task pre-aggregates a group to at most two texts."""
    duplicates_df = results_df.filter(F.col("group_size") > 1).select(
        "row_key", "text_sha256", "keep_id"
    )
    groups = (
        _normalise_texts(docs)
        .join(duplicates_df, "row_key")
        .groupBy("text_sha256", "keep_id")
    )
    if (
        collision := groups.agg((F.min("text") != F.max("text")).alias("differ"))
        .filter("differ")
        .first()
    ):
        raise InvalidInputError(
            f"Different texts have the digest and witnesses of document {collision.keep_id}."
        )


def _normalise_texts(docs: DataFrame) -> DataFrame:
    text = F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ")
    return docs.select(row_key().alias("row_key"), text.alias("text"))


def _build_initial_runs(fingerprints_df: DataFrame, n_buckets: int) -> DataFrame:
    entries = fingerprints_df.groupBy("node", *DEDUP_KEY_COLUMNS)
    entries = entries.agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    entry = F.struct(
        F.struct(*DEDUP_KEY_COLUMNS).alias("identity"), "keep_id", "group_size"
    )
    buckets = entries.groupBy("node", _hash_bucket(entry, n_buckets).alias("lane"))
    return buckets.agg(F.sort_array(F.collect_list(entry)).alias("run"))


def _merge_level(runs_df: DataFrame, n_buckets: int, fan_in: int) -> DataFrame:
    """Split each run into `fan_in` sub-buckets, then merge the runs of adjacent nodes within each sub-bucket."""
    sub_bucket = F.explode(
        F.array(*[F.col("lane") + i * n_buckets for i in range(fan_in)])
    )
    splits_df = runs_df.select(
        F.floor(F.col("node") / fan_in).alias("node"), "run", sub_bucket.alias("lane")
    )
    splits_df = splits_df.withColumn(
        "run",
        F.filter(
            "run",
            lambda entry: _hash_bucket(entry, n_buckets * fan_in) == F.col("lane"),
        ),
    )
    # Spark sorts arrays with a natural merge sort, which detects the presorted runs and only has to merge them.
    merged_df = splits_df.groupBy("node", "lane").agg(
        F.sort_array(F.flatten(F.collect_list("run"))).alias("run")
    )
    return _merge_adjacent_duplicates(merged_df.filter(F.size("run") > 0))


def _merge_adjacent_duplicates(runs_df: DataFrame) -> DataFrame:
    """Merge consecutive entries with the same deduplication key, taking the minimum ID and summing group sizes."""
    run, group_starts = F.col("run"), F.col("starts")

    def is_group_start(index: Column) -> Column:
        return ~F.get(run, index)["identity"].eqNullSafe(
            F.get(run, index - 1)["identity"]
        )

    def merge_group(start: Column, group_index: Column) -> Column:
        group = F.transform(
            F.sequence(start, group_starts[group_index + 1] - 1),
            lambda index: run[index],
        )
        return F.struct(
            run[start]["identity"].alias("identity"),
            F.array_min(group["keep_id"]).alias("keep_id"),
            F.aggregate(
                group["group_size"], F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("group_size"),
        )

    # The index just past the end of the run also counts as a start, acting as a sentinel for the last group.
    boundaries_df = runs_df.withColumn(
        "starts", F.filter(F.sequence(F.lit(0), F.size(run)), is_group_start)
    )
    return boundaries_df.select(
        "node",
        "lane",
        F.transform(
            F.slice(group_starts, 1, F.size(group_starts) - 1), merge_group
        ).alias("run"),
    )


def _hash_bucket(entry: Column, n_buckets: int) -> Column:
    return F.pmod(entry["identity"]["witness"], F.lit(n_buckets))
