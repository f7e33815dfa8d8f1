"""Test gradient boosting on binned rows, the code path used for large training sets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from claimwing.models import binned_boosting, bins, store
from claimwing.models.boosted import BoostedTrees
from claimwing.models.settings import BOOSTED_FULL, BoostingSettings
from claimwing.models.training_set import TrainingSet
from tests.helpers import roc_auc
from tests.planted import make_synthetic_features, predict_scores

BINNED_SETTINGS = BoostingSettings(n_trees=12, max_depth=3, binned_from_rows=0)


@pytest.fixture(scope="module")
def data(spark):
    return TrainingSet.of(make_synthetic_features(spark))


@pytest.fixture(scope="module")
def trees(data):
    return BoostedTrees.fit(data, BINNED_SETTINGS)


def test_trees_match_mllib_without_subsampling(data):
    settings = replace(BINNED_SETTINGS, max_depth=4, row_share=1.0, input_share=1.0)
    binned_model = BoostedTrees.fit(data, settings)
    mllib_model = BoostedTrees.fit(
        data, replace(settings, binned_from_rows=data.n_rows + 1)
    )
    assert binned_model.path and not mllib_model.path
    assert predict_scores(binned_model, data.train) == pytest.approx(
        predict_scores(mllib_model, data.train), abs=1e-8
    )
    impurity_decreases = [
        model.nodes.query("left >= 0").eval("gain * weight").sum()
        for model in (binned_model, mllib_model)
    ]
    assert impurity_decreases[0] == pytest.approx(impurity_decreases[1])


def test_each_tree_subsamples_rows_and_features(data, trees):
    row_fractions = (
        trees.nodes.query("node == 0").weight / (2 * data.classes.n_negative)
    ).tolist()
    assert (
        row_fractions == pytest.approx([0.8] * 12, abs=0.05)
        and len(set(row_fractions)) == 12
    )
    stumps = BoostedTrees.fit(
        data,
        replace(
            BINNED_SETTINGS,
            max_depth=1,
            learning_rate=1e-6,
            row_share=1.0,
            input_share=0.1,
        ),
    )
    assert stumps.nodes.query("left >= 0").input.nunique() > 3


def test_trees_are_unaffected_by_partitioning_and_cache_eviction(
    spark, data, trees, monkeypatch
):
    monkeypatch.setattr(bins, "_ROWS_PER_PIECE", 100)
    monkeypatch.setattr(bins, "_PIECES_PER_BLOCK", 2)
    monkeypatch.setattr(binned_boosting, "_TREES_PER_CHECKPOINT", 5)
    monkeypatch.setattr(binned_boosting, "_FAN_IN", 2)
    with ThreadPoolExecutor(1) as pool:
        fit_future = pool.submit(
            BoostedTrees.fit, replace(data, n_tasks=3), BINNED_SETTINGS
        )
        while not wait([fit_future], timeout=0.3).done:
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
    pd.testing.assert_frame_equal(
        fit_future.result().nodes, trees.nodes, check_exact=True
    )


def test_trees_learn_signal_and_round_trip_through_model_store(workspace, data, trees):
    predictions = trees.score(data.val).drop("inputs").toPandas()
    assert (
        trees.n_trees == 12
        and roc_auc(predictions.is_eligible, predictions.p_delay) > 0.65
    )
    store.save_model(workspace, store.DelayModel(BOOSTED_FULL, data.encoder, trees))
    reloaded = store.load_model(workspace, BOOSTED_FULL).classifier
    assert np.array_equal(
        predict_scores(reloaded, data.val), predict_scores(trees, data.val)
    )


def test_high_cardinality_feature_gets_equal_weight_bins(data):
    binning, blocks = bins.bin_rows(data, max_bins=4, seed=1)
    _, labels, codes = (
        np.concatenate(parts, axis=-1) for parts in zip(*blocks.collect(), strict=True)
    )
    distance_bins = codes[
        binning.column[data.encoder.input_names().index("distance_km")]
    ]
    bin_weights = np.bincount(distance_bins, 0.5 / np.bincount(labels)[labels])
    assert len(labels) == data.n_rows and bin_weights == pytest.approx(
        [0.25] * 4, abs=0.04
    )


def test_supports_categorical_feature_with_more_than_256_values(spark):
    flights = spark.range(6000).selectExpr(
        "id AS record_id",
        "5 AS month",
        "format_string('type %03d', id % 300) AS aircraft_type",
        "'train' AS split",
        "int(id % 300 = 290) AS is_eligible",
    )
    stump = BoostedTrees.fit(
        TrainingSet.of(flights),
        replace(BINNED_SETTINGS, n_trees=1, row_share=1.0, input_share=1.0),
    )
    assert stump.nodes.input.tolist() == [291, -1, -1] and stump.nodes.value[
        1:
    ].tolist() == pytest.approx([-2, 2])
