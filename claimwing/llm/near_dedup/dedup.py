"""Cluster documents that match, directly or transitively, by the Jaccard similarity of their shingles.

1. Compute MinHash signatures in a single pass. Documents with identical shingle sets collapse into one node.
2. Generate star-shaped candidate edges from LSH buckets, verify them on the full sets, and find connected components.
3. For buckets that still span multiple components, generate more candidates per document on each pass, until every
   pair in a bucket is either connected or proven dissimilar. Limiting the edges per pass therefore loses no matches.

Only the texts of documents that share a bucket are materialized for edge verification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.llm.near_dedup.candidates import (
    BLOCK_BYTES,
    build_bucket_edges,
    find_candidate_edges,
    find_unresolved_members,
)
from claimwing.llm.near_dedup.components import connected_components
from claimwing.llm.near_dedup.minhash import (
    DEFAULT_SIMILARITY,
    SIGNATURE_SCHEMA,
    MinHasher,
    SimilaritySettings,
)
from claimwing.llm.rows import (
    filter_and_deduplicate,
    make_row_udf,
    row_key,
    text_or_empty,
)
from claimwing.operators.lookup import Lookup
from claimwing.operators.top import keep_first_per_key
from claimwing.session import materialize

# The candidate limit per document on the first refinement pass, and its multiplier on each later pass.
_CANDIDATE_GROWTH_FACTOR = 4


def find_near_copies(
    docs: DataFrame,
    similarity: SimilaritySettings = DEFAULT_SIMILARITY,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id`, `kept` and `row_key` for each row.

    Words are compared after ASCII lowercasing, and texts are never truncated. `component_id` is the smallest id in the
    connected component, and the row with that id is marked `kept`.

    Rows with a null id or with null, empty or blank text never match and are always kept. Duplicate rows get the same
    result, and rows that share an id count as one document. Empty input returns an empty DataFrame.
    """
    minhash_udf = make_row_udf(MinHasher(similarity), SIGNATURE_SCHEMA)
    signatures = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        minhash_udf(text_or_empty()).alias("signature"),
    )
    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    signatures = signatures.select("doc_id", "row_key", "signature.*")
    signatures = materialize(
        signatures.withColumn("set_digest", F.when(is_matchable, F.col("set_digest")))
    )
    shingle_sets = materialize(
        keep_first_per_key(signatures.filter(is_matchable), ["set_digest"], "doc_id")
    )

    components = cluster_shingle_sets(docs, shingle_sets, similarity, block_bytes)
    labels = shingle_sets.join(components, "doc_id", "left").select(
        "set_digest", F.coalesce("hub", "doc_id").alias("label")
    )
    labelled = Lookup.measure(materialize(labels)).attach(
        signatures.drop("buckets"), ["set_digest"], spread_by="row_key"
    )
    component_id = F.coalesce("label", "doc_id")
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row per component found by `find_near_copies`, preserving the input columns."""
    return filter_and_deduplicate(docs, find_near_copies(docs, similarity))


def cluster_shingle_sets(
    docs: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilaritySettings,
    block_bytes: int,
) -> DataFrame:
    """Map each shingle set's `doc_id` to `hub`, the smallest id in its component. The hubs themselves have no row."""
    members = materialize(build_bucket_edges(shingle_sets))
    edges = materialize(members.select("doc_id", "hub").distinct())
    candidate_ids = edges.select(
        F.explode(F.array("doc_id", "hub")).alias("doc_id")
    ).distinct()
    texts = materialize(
        docs.select("doc_id", text_or_empty().alias("text")).join(
            candidate_ids, "doc_id", "left_semi"
        )
    )
    components = connected_components(_verify_edges(edges, texts, similarity))

    max_candidates = _CANDIDATE_GROWTH_FACTOR
    while (
        members := materialize(
            find_unresolved_members(members, components, block_bytes)
        )
    ).count():
        edges = materialize(
            find_candidate_edges(members, texts, similarity, max_candidates)
        )
        if not edges.count():
            break
        components = connected_components(
            components.unionByName(_verify_edges(edges, texts, similarity))
        )
        docs_at_limit = edges.filter(F.col("partner_no") == max_candidates)
        if not docs_at_limit.count():
            break
        buckets = materialize(
            members.join(docs_at_limit, "doc_id", "left_semi")
            .select("bucket")
            .distinct()
        )
        members = Lookup.measure(buckets).attach(
            members, ["bucket"], spread_by="doc_id", how="left_semi"
        )
        max_candidates *= _CANDIDATE_GROWTH_FACTOR
    return components


def _verify_edges(
    edges: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep edges whose texts meet the similarity threshold. The `hub` key may be skewed; a `doc_id` has few edges."""
    edges_with_text = edges.select("doc_id", "hub").join(texts, "doc_id")
    pairs = (
        Lookup.measure(texts)
        .renamed("hub", "hub_text")
        .attach(edges_with_text, ["hub"], spread_by="doc_id", how="inner")
    )
    compared = pairs.select(
        "doc_id",
        "hub",
        make_row_udf(similarity.links, "boolean")("text", "hub_text").alias("is_link"),
    )
    return compared.filter("is_link").drop("is_link")
