"""Test the domain classifier on held-out documents and the sampling rates against known optima."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwing.llm import queries, recipe
from claimwing.llm.mixing.domains import (
    UNKNOWN_DOMAIN,
    ClassifierSettings,
    DomainClassifier,
)
from claimwing.llm.mixing.rates import (
    MixTargets,
    apply_mix,
    fit_sampling_rates,
    plan_mix,
)
from claimwing.llm.tables import read_corpus_table
from claimwing.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, domain string"
POSTERIORS_SCHEMA = "n_tokens bigint, posteriors array<double>"


def fitted_rates(spark, token_counts, posteriors, targets):
    posteriors_df = create_small_dataframe(
        spark, zip(token_counts, posteriors.tolist(), strict=True), POSTERIORS_SCHEMA
    )
    return fit_sampling_rates(
        posteriors_df, "abc"[: posteriors.shape[1]], targets
    ).rates(posteriors)


def test_domain_mix_query_meets_targets_and_classifies_held_out_documents(
    spark, small_data
):
    plan = collect_by_id(queries.domain_mix(spark, small_data))
    docs, labels = (
        collect_by_id(read_corpus_table(spark, small_data, name))
        for name in ("documents", "labels")
    )
    assert plan.keys() == docs.keys()
    held_out = [
        row
        for doc_id, row in plan.items()
        if doc_id not in labels and row.domain != recipe.LOW_QUALITY
    ]
    assert (
        len(held_out) > 400
        and np.mean([row.domain == docs[row.doc_id].lang for row in held_out]) > 0.95
    )

    token_budget = sum(row.n_tokens for row in plan.values())
    for domain, weight in recipe.DOMAIN_WEIGHTS.items():
        doc_stats = np.array(
            [
                (r.rate, r.n_copies, r.n_tokens * r[f"p_{domain}"] / token_budget)
                for r in plan.values()
            ]
        )
        assert doc_stats[:, 0] @ doc_stats[:, 2] == pytest.approx(weight, abs=2e-4)
        assert doc_stats[:, 1] @ doc_stats[:, 2] == pytest.approx(weight, abs=0.04)
    assert all(
        0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in plan.values()
    )


def test_one_hot_membership_rates_equal_target_over_available_tokens(spark):
    rates = fitted_rates(
        spark,
        [10, 70, 20, 100],
        np.eye(3)[[0, 0, 1, 2]],
        MixTargets({"a": 1, "b": 1, "z": 5}, 0.5),
    )
    assert rates == pytest.approx([50 / 80, 50 / 80, 50 / 20, 0])


def test_soft_memberships_meet_targets_within_rate_bounds(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 1000, 500)
    posteriors = rng.dirichlet([0.8, 0.3, 0.2], 500)
    rates = fitted_rates(
        spark,
        token_counts.tolist(),
        posteriors,
        MixTargets({"a": 0.3, "b": 0.4, "c": 0.3}, max_rate=3),
    )
    assert (rates * token_counts) @ posteriors / token_counts.sum() == pytest.approx(
        [0.3, 0.4, 0.3], abs=1e-4
    )
    assert (rates.min(), rates.max()) == (0, 3)


def test_infeasible_target_caps_rate_and_logs_shortfall(spark, caplog):
    rates = fitted_rates(
        spark, [90, 10], np.eye(2), MixTargets({"a": 1, "b": 1}, max_rate=2)
    )
    assert (
        rates == pytest.approx([50 / 90, 2])
        and "misses the target of b by -30" in caplog.text
    )


def test_classifier_trains_on_bounded_sample(spark):
    docs = make_documents_df(
        spark,
        [
            (n, generate_text(n, 40, ["xa", "yo"] if n % 2 else ["pi", "ku"]))
            for n in range(300)
        ],
    )
    labelled_df = docs.select("doc_id", (F.col("doc_id") % 2).alias("domain"))
    classifier = DomainClassifier.fit(
        docs, labelled_df, ClassifierSettings(max_examples=30, max_iterations=5)
    )
    assert classifier.model.summary.predictions.count() == 30
    memberships = classifier.memberships(
        docs.withColumn("n", F.nullif(F.col("doc_id") - 1, F.lit(5))), "n"
    ).collect()
    for row in memberships:
        assert row.posteriors[row.row_key.doc_id % 2] > 0.5
        assert row.n_tokens == (
            0 if row.row_key.doc_id in (0, 6) else row.row_key.doc_id - 1
        )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, 9000, ["xa", "yo"])) for n in range(10, 20)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    labels = [
        (1, "a"),
        (6, "a"),
        (10, "b"),
        (10, "b"),
        (11, None),
        (None, "c"),
        (99, "d"),
    ]
    labelled_df = create_small_dataframe(spark, labels, LABELLED_SCHEMA)
    classifier = DomainClassifier.fit(
        docs, labelled_df, ClassifierSettings(max_iterations=10)
    )
    assert classifier.domains == ("a", "b")
    plan = plan_mix(docs, classifier, MixTargets({"a": 1, "b": 9}))
    plan_rows = plan.collect()
    mixed_df = apply_mix(docs, plan)
    assert Counter(row.doc_id for row in plan_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert [row.n_tokens for row in plan_rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert all(
        row.n_copies in (2, 3) for row in plan_rows if row.doc_id in range(10, 20)
    )
    assert mixed_df.columns == docs.columns
    expected_counts = Counter(
        row.doc_id for row in plan_rows for _ in range(row.n_copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_mix_is_unchanged_without_labels(spark, rows):
    docs = make_documents_df(spark, rows)
    plan = plan_mix(
        docs,
        DomainClassifier.fit(docs, create_small_dataframe(spark, [], LABELLED_SCHEMA)),
        MixTargets({"a": 1}),
    )
    assert plan.select("domain", "rate", "n_copies").collect() == [
        (UNKNOWN_DOMAIN, 1.0, 1)
    ] * len(rows)
