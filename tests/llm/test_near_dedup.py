"""Test MinHash near-deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimwing.llm import queries, sql
from claimwing.llm.near_dedup.candidates import build_bucket_edges
from claimwing.llm.near_dedup.components import connected_components
from claimwing.llm.near_dedup.dedup import (
    drop_near_duplicates,
    find_near_copies,
    cluster_shingle_sets,
)
from claimwing.llm.near_dedup.minhash import MinHasher, SimilaritySettings
from claimwing.llm.near_dedup.parity import find_nearest_candidates, parity_bitmap
from claimwing.operators.frames import create_small_dataframe
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, session_settings
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def find_connected_components(ids, edges):
    labels = {doc_id: doc_id for doc_id in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_near_dedup(rows, shingle_size, threshold_percent):
    shingle_sets = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
            if words
        }
    eligible_ids = [
        doc_id
        for doc_id, shingles in shingle_sets.items()
        if shingles and doc_id is not None
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(eligible_ids, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if 100 * n
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    labels = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_overlapping_sets(rng, n_shared, n_exclusive):
    hashes = rng.integers(0, 2**64, n_shared + 2 * n_exclusive, np.uint64)
    return np.sort(hashes[: n_shared + n_exclusive]), np.sort(hashes[n_exclusive:])


def test_near_copies_query_matches_reference_sql(spark, small_data):
    assert_matches_corpus_sql(
        queries.near_copies(spark, small_data), small_data, sql.NEAR_COPIES_SQL
    )


@pytest.mark.parametrize("n_own", [1, 10, 1000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(n_own):
    rng = np.random.default_rng(0)
    hasher = MinHasher(SimilaritySettings())
    signature_pairs = (
        map(hasher.signature, make_overlapping_sets(rng, 3 * n_own, n_own))
        for _ in range(200)
    )
    estimates = [np.mean(left == right) for left, right in signature_pairs]
    assert (
        np.mean(estimates) == pytest.approx(0.6, abs=0.01) and np.std(estimates) < 0.06
    )


@pytest.mark.parametrize("n_own", [1, 7, 57, 700])
def test_bitmap_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(n_own):
    rng = np.random.default_rng(n_own)
    for _ in range(30):
        left, right = make_overlapping_sets(rng, 8 * n_own, n_own)
        unrelated, _ = make_overlapping_sets(rng, 9 * n_own, 0)
        shingle_sets = [
            left,
            right,
            np.intersect1d(left, right),
            np.union1d(left, right),
            unrelated,
        ]
        members = {
            "doc_id": range(5),
            "component_id": range(5),
            "asks": [True] * 5,
            "answers": [True] * 5,
        }
        tile = pa.table(
            members
            | {
                "n_shingles": list(map(len, shingle_sets)),
                "bitmap": list(map(parity_bitmap, shingle_sets)),
            }
        )
        edges = {
            (edge["hub"], edge["doc_id"])
            for edge in find_nearest_candidates(tile, 80, 9).to_pylist()
        }
        assert edges == set(combinations(range(4), 2))


def test_bucket_yields_one_edge_per_non_hub_member(spark):
    shingle_sets_df = (
        spark.range(3000)
        .toDF("doc_id")
        .withColumns({"n_shingles": F.lit(9), "buckets": F.lit([7])})
    )
    assert sorted(
        build_bucket_edges(shingle_sets_df).select("doc_id", "hub").collect()
    ) == [(n, 0) for n in range(1, 3000)]


def test_finds_all_duplicates_in_large_bucket_with_dissimilar_hub(spark):
    rng = random.Random(1)
    similarity = SimilaritySettings(3, 85)
    base_texts = [generate_text(seed, 100 + 20 * seed) for seed in range(3)]
    rows = [
        (0, generate_text(99, 120)),
        *(
            (n, apply_random_edits(base_texts[n % 3], rng.randint(1, 4), rng))
            for n in range(1, 150)
        ),
    ]
    expected = brute_force_near_dedup(rows, 3, 85)
    shingle_sets_df = create_small_dataframe(
        spark, [row[:2] for row in expected], "doc_id bigint, n_shingles bigint"
    )
    clusters_df = cluster_shingle_sets(
        make_documents_df(spark, rows),
        shingle_sets_df.withColumn("buckets", F.lit([7])),
        similarity,
        block_bytes=8000,
    )
    assert dict(clusters_df.collect()) == {
        doc_id: label for doc_id, _, label, is_canonical in expected if not is_canonical
    }
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 100


def test_handles_edit_chains_skewed_duplicates_and_shared_passages(spark):
    rng = random.Random(2)
    texts = [generate_text(1, 200)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    texts += [generate_text(2, 50)] * 150 + [
        f"{generate_text(3, 100)} {generate_text(seed, rng.randint(8, 40))}"
        for seed in range(10, 60)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    with session_settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            find_near_copies(make_documents_df(spark, rows)).drop("row_key").collect(),
            brute_force_near_dedup(rows, 5, 80),
        )


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(3)
    ids = rng.sample(range(1000), 120)
    edges = [
        *zip(ids[:40], ids[1:41], strict=True),
        *((ids[50], neighbour) for neighbour in ids[51:110]),
        (ids[111], ids[112]),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "doc_id bigint, hub bigint"),
        links_per_task=30,
    )
    assert sorted(components_df.collect()) == sorted(
        (n, label)
        for n, label in find_connected_components(ids, edges).items()
        if n != label
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    short_texts = ["One", "one\n", "one two", "É", "é"]
    boundary_texts = [
        make_numbered_text("a", 22),
        make_numbered_text("a", 19),
        make_numbered_text("b", 21),
        make_numbered_text("b", 18),
    ]
    rows = [
        *make_edge_case_rows(),
        (9, generate_text(5, 150_001)),
        *enumerate(short_texts + boundary_texts, start=10),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    expected = brute_force_near_dedup(rows, 3, 85)
    assert_same_rows(
        find_near_copies(docs, SimilaritySettings(3, 85)).drop("row_key").collect(),
        expected,
    )
    assert [doc_id for doc_id, *_, is_canonical in expected if not is_canonical] == [
        9,
        11,
        16,
    ]
    deduplicated_df = drop_near_duplicates(docs, SimilaritySettings(3, 85))
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {row[0] for row in expected if row[-1]}
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
