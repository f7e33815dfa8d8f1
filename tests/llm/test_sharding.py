"""Test minimax sharding against a dynamic programming reference."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwing.llm import queries
from claimwing.llm.sharding.cuts import plan_shards
from claimwing.llm.sharding.shards import assign_shards, write_shards
from claimwing.llm.tables import read_corpus_table
from claimwing.operators.frames import create_small_dataframe
from tests.helpers import LARGE_DATA_CONF, session_settings
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def min_shard_capacity(sizes, n_shards):
    offsets = np.array([0, *accumulate(sizes)])
    min_capacities = offsets
    for _ in range(n_shards - 1):
        min_capacities = np.array(
            [
                np.maximum(
                    min_capacities[: end + 1], offsets[end] - offsets[: end + 1]
                ).min()
                for end in range(len(offsets))
            ]
        )
    return min_capacities[-1]


def assert_optimal(assignments, rows, n_shards):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    assert Counter(row.doc_id for row in assignments) == Counter(
        doc_id for doc_id, _ in rows
    )
    shards = defaultdict(list)
    groups = defaultdict(list)
    for row in sorted(assignments, key=lambda row: (row.shard, row.slot)):
        assert (row.size, row.text_crc32) == (
            len(texts[row.doc_id]) + 1,
            zlib.crc32(texts[row.doc_id]),
        )
        assert row.slot == len(shards[row.shard]) and 0 <= row.shard < n_shards
        shards[row.shard].append(row.size)
        groups[texts[row.doc_id]].append(row)
    assert all(len({row.shard for row in group}) == 1 for group in groups.values())
    first_ids = [
        group[0].doc_id for group in groups.values() if group[0].doc_id is not None
    ]
    assert first_ids == sorted(first_ids)
    group_sizes = [sum(row.size for row in group) for group in groups.values()]
    assert max(map(sum, shards.values())) == min_shard_capacity(group_sizes, n_shards)
    return [sum(sizes) for sizes in shards.values()]


@pytest.mark.parametrize("seed", range(12))
def test_plan_shards_minimizes_capacity(spark, seed):
    rng = random.Random(seed)
    sizes = [
        int(rng.paretovariate(rng.choice([0.8, 3])))
        for _ in range(rng.choice([1, 5, 60, 400]))
    ]
    n_shards = rng.choice([1, 2, 7, 16])
    offsets = [0, *accumulate(sizes)]
    groups_df = create_small_dataframe(
        spark, enumerate(offsets[:-1]), "rank bigint, offset bigint"
    )
    plan = plan_shards(groups_df, len(sizes), offsets[-1], n_shards, zoom=3)
    assert len(plan.starts) == n_shards and set(plan.starts) <= set(offsets)
    max_shard_size = max(
        end - start for start, end in pairwise([*plan.starts, offsets[-1]])
    )
    assert max_shard_size == plan.capacity == min_shard_capacity(sizes, n_shards)


def test_sharding_query_balances_all_shards(spark, small_data):
    assignments = queries.document_shards(spark, small_data).collect()
    rows = (
        read_corpus_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    shard_sizes = assert_optimal(assignments, rows, 16)
    assert len(shard_sizes) == 16 and min(shard_sizes) > 0.85 * max(shard_sizes)
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}


def test_group_spanning_multiple_tasks_stays_in_one_shard(spark):
    rows = [(n, "hot" if n % 3 else f"text {n} " * (n % 7 + 1)) for n in range(1200)]
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "9"}
    ):
        assert (
            len(
                assert_optimal(
                    assign_shards(make_documents_df(spark, rows), 6, zoom=4).collect(),
                    rows,
                    6,
                )
            )
            == 6
        )


def test_supports_custom_grouping_column(spark):
    docs = make_documents_df(spark, [(n, "x") for n in range(12)])
    assignments_df = assign_shards(
        docs, 3, group=F.nullif(F.col("doc_id") % 3, F.lit(1))
    )
    assert sorted(assignments_df.select("doc_id", "shard", "slot").collect()) == [
        (n, n % 3, n // 3) for n in range(12)
    ]


def test_assigns_and_writes_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    assignments_df = assign_shards(docs, 16)
    assert_optimal(assignments_df.collect(), make_edge_case_rows(), 16)
    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(written_df.select("doc_id", "text").collect()) == Counter(
        make_edge_case_rows()
    )
    assignment_columns = ["doc_id", "shard", "slot"]
    assert Counter(written_df.select(assignment_columns).collect()) == Counter(
        assignments_df.select(assignment_columns).collect()
    )


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 4).isEmpty()
