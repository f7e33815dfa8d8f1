"""Test word statistics against a brute-force reference and compression bands on synthetic low-quality text."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimwing.llm import queries
from claimwing.llm.quality import (
    WORD_STATISTICS,
    QualityRules,
    assess_quality,
    band_limit,
    drop_low_quality,
)
from claimwing.llm.tables import read_corpus_table
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def compute_word_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def assert_statistics(results, texts):
    assert results.keys() == texts.keys()
    for doc_id, row in results.items():
        assert tuple(row[name] for name in WORD_STATISTICS) == compute_word_statistics(
            texts[doc_id] or ""
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_quality_query_matches_brute_force_and_keeps_high_quality_documents(
    spark, small_data
):
    results = collect_by_id(queries.document_quality(spark, small_data))
    docs, labels = (
        read_corpus_table(spark, small_data, name).collect()
        for name in ("documents", "labels")
    )
    assert_statistics(results, {row.doc_id: row.text for row in docs})
    high_quality_rows = [results[row.doc_id] for row in labels if row.quality == 1]
    assert high_quality_rows and all(
        row.kept for row in high_quality_rows if not row.base_failed
    )


def test_each_rule_flags_matching_low_quality_text(spark):
    # The low-quality samples are synthetic test data.
    noise = base64.encodebytes(random.Random(1).randbytes(3000)).decode()
    templated_text = " ".join(f"item number {n} is like others" for n in range(120))
    texts_by_fault = {
        None: generate_text(1, 800),
        "too_few_words": generate_text(2, 19),
        "repeated_words": f"{generate_text(3, 100)}\n" * 2,
        "repetitive": templated_text,
        "incompressible": noise,
        "odd_chunks": templated_text + noise,
    }
    results = collect_by_id(
        assess_quality(make_documents_df(spark, enumerate(texts_by_fault.values())))
    )
    assert [results[doc_id].fault for doc_id in range(len(texts_by_fault))] == list(
        texts_by_fault
    )


def test_band_limit_interpolates_by_length(spark):
    limit = band_limit(F.col("id"), [(4, 1.0), (16, 0.5), (32, 0.4)])
    limits = dict(spark.range(65).select("id", limit).collect())
    assert [limits[n] for n in (0, 4, 8, 16, 32, 64)] == pytest.approx(
        [1.0, 1.0, 0.75, 0.5, 0.4, 0.4]
    )


def test_allows_up_to_thirty_percent_repeated_words(spark):
    texts = [
        " ".join([f"r{n}" for n in range(15)] * 2 + [f"w{n}" for n in range(n_unique)])
        for n_unique in (70, 69)
    ]
    results = collect_by_id(
        assess_quality(make_documents_df(spark, enumerate(texts)), QualityRules())
    )
    assert [(results[n].n_repeat_words, results[n].base_failed) for n in (0, 1)] == [
        (30, False),
        (30, True),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (8, "a a a a a a a a a b\n \n \nx <y>\nx <y>\nx <y> "),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    results = collect_by_id(assess_quality(docs))
    assert_statistics(results, dict(rows))
    assert (results[1].compression_ratio, results[1].n_chunks, results[1].fault) == (
        None,
        0,
        "too_few_words",
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(filtered_df.select("doc_id", "kept").collect()) == {
        (5, "extra"): 1,
        (6, "extra"): 2,
        (None, "extra"): 1,
    }
    assert assess_quality(make_documents_df(spark, [])).isEmpty()


def test_filter_evaluates_udf_once_without_shuffle(spark, tiny_data):
    plan = get_physical_plan(
        drop_low_quality(read_corpus_table(spark, tiny_data, "documents"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
