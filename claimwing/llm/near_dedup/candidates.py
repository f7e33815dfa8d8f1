"""Generate candidate edges as star graphs, so the edge count is linear rather than quadratic in LSH bucket size.

The first pass connects every bucket member to the smallest id, the hub. This resolves a bucket of duplicates, but two
members may be similar to each other and not to the hub. In buckets that still span multiple components, each member
outside the largest component therefore becomes the centre of a small star, with edges to its nearest candidates.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.llm.near_dedup.minhash import SimilaritySettings
from claimwing.llm.near_dedup.parity import (
    CANDIDATES_SCHEMA,
    find_nearest_candidates,
    parity_bitmap,
)
from claimwing.llm.rows import make_row_udf
from claimwing.operators.lookup import Lookup
from claimwing.operators.top import top_n_per_group
from claimwing.session import materialize

# Large buckets are searched one block pair at a time. Each member uses about one byte per shingle plus fixed overhead.
BLOCK_BYTES = 1 << 19
_MEMBER_BYTES = 128


def build_bucket_edges(shingle_sets: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id`, `n_shingles` and `hub` (the bucket's smallest id) for each non-hub bucket member."""
    members = shingle_sets.select(
        F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("n_members")
    )
    hubs = Lookup.measure(
        materialize(buckets.filter(F.col("n_members") > 1).drop("n_members"))
    )
    return hubs.attach(members, ["bucket"], spread_by="doc_id", how="inner").filter(
        F.col("doc_id") != F.col("hub")
    )


def find_unresolved_members(
    members: DataFrame, components: DataFrame, block_bytes: int
) -> DataFrame:
    """Filter to members of buckets that span multiple components, and hash-partition each bucket into blocks.

    Adds `component_id`, the member's `block`, the bucket's `n_blocks`, and `n_outer`: the number of leading blocks,
    which hold the members outside the bucket's largest component.
    """
    labelled = members.select("bucket", "doc_id", "n_shingles").join(
        components, "doc_id", "left"
    )
    labelled = materialize(
        labelled.withColumn("component_id", F.coalesce("hub", "doc_id")).drop("hub")
    )
    sizes = labelled.groupBy("bucket", "component_id").agg(
        F.sum(F.col("n_shingles") + _MEMBER_BYTES).alias("n_bytes")
    )
    layouts = sizes.groupBy("bucket").agg(
        F.max(F.struct("n_bytes", "component_id"))["component_id"].alias("largest"),
        F.ceil((F.sum("n_bytes") - F.max("n_bytes")) / block_bytes).alias("n_outer"),
        F.ceil(F.max("n_bytes") / block_bytes).alias("n_inner"),
    )
    unresolved_buckets = Lookup.measure(
        materialize(layouts.filter(F.col("n_outer") > 0))
    )
    id_hash = F.xxhash64("doc_id")
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    is_outside_largest = F.col("component_id") != F.col("largest")
    block = F.when(is_outside_largest, F.pmod(id_hash, n_outer)).otherwise(
        n_outer + F.pmod(id_hash, n_inner)
    )
    unresolved_members = unresolved_buckets.attach(
        labelled, ["bucket"], spread_by="doc_id", how="inner"
    )
    return unresolved_members.withColumns(
        {"block": block, "n_blocks": n_outer + n_inner}
    ).drop("largest", "n_inner")


def find_candidate_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    max_candidates: int,
) -> DataFrame:
    """Pair rows from `find_unresolved_members` with up to `max_candidates` members of other components, nearest first.

    If a `doc_id` has fewer edges than the limit, they include all of its possible matches.
    """

    def search_block_pair(block_pair: pa.Table) -> pa.Table:
        return find_nearest_candidates(
            block_pair, similarity.min_percent, max_candidates
        )

    bitmap_udf = make_row_udf(
        lambda text: parity_bitmap(similarity.shingle_hashes(text)), "binary"
    )
    bitmaps = texts.join(members, "doc_id", "left_semi").select(
        "doc_id", bitmap_udf("text").alias("bitmap")
    )
    block_pairs = _replicate_to_block_pairs(members.join(bitmaps, "doc_id")).groupBy(
        "bucket", "asking_block", "answering_block"
    )
    edges = (
        block_pairs.applyInArrow(search_block_pair, CANDIDATES_SCHEMA)
        .groupBy("doc_id", "hub")
        .agg(F.max("distance").alias("distance"))
    )
    return top_n_per_group(
        edges, ["doc_id"], ["distance", "hub"], max_candidates, name="partner_no"
    )


def _replicate_to_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member to every block pair containing its block, skipping pairs within the largest component."""
    block = F.col("block")
    n_pairs = F.when(block < F.col("n_outer"), F.col("n_blocks")).otherwise(
        F.col("n_outer")
    )
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_pairs - 1))
    )
    pair_cols: dict[str, Column] = {
        "asking_block": F.least("block", "other"),
        "answering_block": F.greatest("block", "other"),
        "asks": block <= F.col("other"),
        "answers": block >= F.col("other"),
    }
    return replicated.withColumns(pair_cols).select(
        "bucket", "doc_id", "component_id", "n_shingles", "bitmap", *pair_cols
    )
