"""Test the random forest on binned rows, the code path used for large training sets."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from claimwing.models import bins, store
from claimwing.models.binned_forest import compute_bootstrap_counts, grow_forest
from claimwing.models.forest import Forest
from claimwing.models.growing import NodeRouting
from claimwing.models.probability import COLUMN_SETTINGS, with_probability
from claimwing.models.settings import FOREST, ForestSettings
from claimwing.models.training_set import TrainingSet
from claimwing.operators.sampling import random_key
from tests.helpers import column, roc_auc
from tests.planted import make_synthetic_features, predict_scores

BINNED_SETTINGS = ForestSettings(n_trees=25, max_depth=5, binned_from_rows=0)


@pytest.fixture(scope="module")
def data(spark):
    return TrainingSet.of(make_synthetic_features(spark))


@pytest.fixture(scope="module")
def forest(data):
    return Forest.fit(data, BINNED_SETTINGS)


def test_tree_matches_mllib_on_same_bootstrap_sample(spark, data):
    binned_model = Forest.of_trees(
        spark,
        grow_forest(data, replace(BINNED_SETTINGS, n_trees=1), data.n_inputs),
        data.n_inputs,
    )
    row_keys = data.train.select(
        "record_id", random_key("record_id", BINNED_SETTINGS.seed, "trees").alias("key")
    ).toPandas()
    counts = compute_bootstrap_counts(
        row_keys.key.to_numpy().astype(np.uint32) | 1, BINNED_SETTINGS.seed, 0
    )
    assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.1)
    bootstrap_df = data.train.join(
        spark.createDataFrame(row_keys.loc[row_keys.index.repeat(counts)]), "record_id"
    )
    estimator = DecisionTreeClassifier(
        **COLUMN_SETTINGS, maxDepth=5, minInstancesPerNode=BINNED_SETTINGS.min_leaf_rows
    )
    mllib_model = estimator.fit(
        bootstrap_df.withColumn("weight", data.balanced_weight())
    )
    expected = column(
        with_probability(mllib_model, bootstrap_df), "p_delay", "record_id"
    )
    assert len(binned_model.nodes) == mllib_model.numNodes and predict_scores(
        binned_model, bootstrap_df
    ) == pytest.approx(expected, abs=1e-9)


def test_forest_learns_signal_and_round_trips_through_model_store(
    workspace, data, forest
):
    predictions = forest.score(data.val).drop("inputs").toPandas()
    assert (
        forest.n_trees == 25
        and roc_auc(predictions.is_eligible, predictions.p_delay) > 0.65
    )
    assert data.encoder.input_names()[forest.importances().argmax()] == "hour"
    assert forest.nodes.query("node == 0").input.nunique() > 1
    store.save_model(workspace, store.DelayModel(FOREST, data.encoder, forest))
    reloaded = store.load_model(workspace, FOREST).classifier
    assert np.array_equal(
        predict_scores(reloaded, data.val), predict_scores(forest, data.val)
    )


def test_trees_are_unaffected_by_partitioning_and_task_memory(
    data, forest, monkeypatch
):
    monkeypatch.setattr(bins, "_ROWS_PER_PIECE", 100)
    monkeypatch.setattr(bins, "_PIECES_PER_BLOCK", 2)
    refitted = Forest.fit(
        replace(data, n_tasks=3), replace(BINNED_SETTINGS, n_trees=2, task_memory_mb=0)
    )
    expected_nodes = forest.nodes.query("tree < 2")
    pd.testing.assert_frame_equal(
        refitted.nodes.drop(columns="value"),
        expected_nodes.drop(columns="value"),
        check_exact=True,
    )


@pytest.mark.parametrize("depth", [0, 3, 7, 8, 10])
def test_routes_rows_to_correct_leaves_at_any_depth(depth):
    rng = np.random.default_rng(depth)
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_internal = nodes < 2**depth - 1
    split_columns = rng.integers(0, 20, len(nodes))
    lower_bounds = rng.integers(0, 3, len(nodes), np.uint8)
    routing = NodeRouting(
        split_columns,
        lower_bounds,
        is_internal * np.uint8(2),
        np.where(is_internal, 2 * nodes + 1, nodes),
        depth,
    )
    codes = rng.integers(0, 4, (20, 200), np.uint8)
    expected = []
    for row in codes.T.tolist():
        node = 0
        while is_internal[node]:
            node = (
                2 * node
                + 1
                + int(
                    lower_bounds[node]
                    <= row[split_columns[node]]
                    < lower_bounds[node] + 2
                )
            )
        expected.append(node)
    assert routing.place(codes).tolist() == expected
