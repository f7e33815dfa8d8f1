"""Tests for model training, persistence and explanations, using a small synthetic dataset with a known signal."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimwing.errors import InvalidInputError, MissingInputError
from claimwing.models import store
from claimwing.models.boosted import BoostedTrees
from claimwing.models.early_stopping import (
    staged_average_precision,
    fit_with_early_stopping,
)
from claimwing.models.forest import Forest
from claimwing.models.settings import (
    BOOSTED_EARLY_STOP,
    BOOSTED_FULL,
    FOREST,
    LOGISTIC,
    MODEL_NAMES,
    BoostingSettings,
    ForestSettings,
    ModelSettings,
)
from claimwing.models.training import fit_all_models, fit_model, tune_logistic
from claimwing.models.training_set import TrainingSet
from claimwing.operators.frames import create_small_dataframe
from tests.helpers import (
    assert_same_rows,
    average_precision,
    fit_reference_logistic,
    get_physical_plan,
    session_settings,
)

SMALL_MODEL_SETTINGS = ModelSettings(
    forest=ForestSettings(n_trees=40, max_depth=4),
    boosting=BoostingSettings(25, 3, patience=4),
)


@pytest.fixture(scope="module")
def features(spark):
    """Generate flights whose label depends on hour and, weakly, on carrier. Distance is noise and month is constant."""
    rng, n = np.random.default_rng(11), 3000
    flights = pd.DataFrame(
        {
            "record_id": np.arange(n),
            "hour": rng.integers(0, 24, n),
            "month": 5,
            "distance_km": np.where(
                rng.random(n) < 0.1, np.nan, rng.uniform(200, 4000, n)
            ),
            "airline_code": rng.choice(["WN", "NK"], n),
            "split": rng.choice(["train", "val", "test"], n, p=[0.6, 0.2, 0.2]),
        }
    )
    p_delay = 0.02 + 0.35 * (flights.hour > 17) + 0.05 * (flights.airline_code == "NK")
    return spark.createDataFrame(
        flights.assign(is_eligible=(rng.random(n) < p_delay).astype("int32"))
    ).checkpoint()


@pytest.fixture(scope="module")
def held_out(features):
    return features.where("split = 'test'")


@pytest.fixture(scope="module")
def data(features):
    return TrainingSet.of(features)


@pytest.fixture(scope="module")
def models(data):
    return fit_all_models(data, SMALL_MODEL_SETTINGS)


def collect_as_arrays(encoded_df):
    rows = encoded_df.orderBy("record_id").collect()
    return np.stack([row.inputs.toArray() for row in rows]), np.array(
        [row.is_eligible for row in rows]
    )


def find_leaves(nodes, inputs):
    """Traverse a single tree and return the leaf index for each row."""
    left, right, split_feature, threshold = (
        nodes[name].to_numpy() for name in ("left", "right", "input", "threshold")
    )
    node_ids = np.zeros(len(inputs), int)
    while (is_internal := left[node_ids] >= 0).any():
        goes_right = (
            inputs[np.arange(len(inputs)), split_feature[node_ids]]
            > threshold[node_ids]
        )
        node_ids = np.where(
            is_internal, np.where(goes_right, right[node_ids], left[node_ids]), node_ids
        )
    return node_ids


def staged_areas(classifier, encoded_df):
    inputs, labels = collect_as_arrays(encoded_df)
    tree_outputs = [
        nodes.value.to_numpy()[find_leaves(nodes, inputs)]
        for _, nodes in classifier.nodes.groupby("tree")
    ]
    return [
        average_precision(labels, log_odds)
        for log_odds in np.cumsum(tree_outputs, axis=0)
    ]


def predict_scores(model, flights_df):
    return model.score(flights_df).orderBy("record_id").toPandas().p_delay.to_numpy()


def test_training_is_independent_of_test_rows_and_partitioning(
    features, models, held_out
):
    is_test = F.col("split") == "test"
    modified_columns = {
        name: F.when(is_test, 1).otherwise(F.col(name))
        for name in ("is_eligible", "hour")
    }
    refitted = fit_all_models(
        TrainingSet.of(features.withColumns(modified_columns).repartition(5)),
        SMALL_MODEL_SETTINGS,
    )
    for name in MODEL_NAMES:
        assert predict_scores(refitted[name], held_out) == pytest.approx(
            predict_scores(models[name], held_out), abs=1e-9
        )


def test_logistic_tuning_matches_reference_solver(data):
    (inputs, labels), (val_inputs, val_labels) = collect_as_arrays(
        data.train
    ), collect_as_arrays(data.val)
    candidates_df, best_model = tune_logistic(data, (0.001, 10.0))
    for row in candidates_df.collect():
        predict, loss = fit_reference_logistic(inputs, labels, row.c_value)
        assert row.train_log_loss == pytest.approx(loss, abs=1e-4)
        assert row.val_auc_pr == pytest.approx(
            average_precision(val_labels, predict(val_inputs)), abs=0.002
        )
        if row.is_best:
            assert row.val_auc_pr == candidates_df.agg(F.max("val_auc_pr")).first()[0]
            predictions = (
                best_model.classifier.score(data.val)
                .drop("inputs")
                .orderBy("record_id")
                .toPandas()
            )
            assert predictions.p_delay.tolist() == pytest.approx(
                predict(val_inputs), abs=1e-3
            )


def test_each_boosted_tree_fits_residuals_of_previous_trees(data):
    trees = BoostedTrees.fit(
        data, BoostingSettings(n_trees=12, max_depth=3, row_share=1.0, input_share=1.0)
    )
    inputs, labels = collect_as_arrays(data.train)
    weights = np.where(labels == 1, data.classes.positive_ratio_weight, 1)
    log_odds = np.zeros(len(labels))

    def score_split(residuals, groups):
        return sum(
            (weights * residuals)[groups == g].sum() ** 2 / weights[groups == g].sum()
            for g in set(groups)
        )

    for tree_index, nodes in trees.nodes.groupby("tree"):
        residuals, leaves = labels - 1 / (1 + np.exp(-log_odds)), find_leaves(
            nodes, inputs
        )
        leaf_values = nodes.value.to_numpy()[leaves]
        root = next(nodes.itertuples())
        mean_residuals = (
            np.bincount(leaves, weights * residuals)[leaves]
            / np.bincount(leaves, weights)[leaves]
        )
        assert leaf_values == pytest.approx(
            (8 * 0.05 if tree_index else 4) * mean_residuals, abs=1e-9
        )
        candidate_splits = [
            values > threshold
            for values in inputs.T
            if len(set(values)) < 30
            for threshold in set(values)
        ]
        best_score = max(
            score_split(residuals, split_mask) for split_mask in candidate_splits
        )
        assert (
            score_split(residuals, inputs[:, root.input] > root.threshold)
            >= best_score - 1e-9
        )
        log_odds += leaf_values


def test_boosting_subsamples_rows_per_tree(data, models):
    roots = models[BOOSTED_FULL].classifier.nodes.query("node == 0 and tree < 5")
    sample_fractions = (roots.weight / (2 * data.classes.n_negative)).tolist()
    assert (
        sample_fractions == pytest.approx([0.8] * 5, abs=0.05)
        and len(set(sample_fractions)) == 5
    )


def test_boosting_is_unaffected_by_cache_eviction(spark, data, models):
    with ThreadPoolExecutor(1) as pool:
        fit_future = pool.submit(BoostedTrees.fit, data, SMALL_MODEL_SETTINGS.boosting)
        while not wait([fit_future], timeout=0.3).done:
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
    pd.testing.assert_frame_equal(
        fit_future.result().nodes, models[BOOSTED_FULL].classifier.nodes
    )


@pytest.mark.parametrize("patience", [1, 4, 100])
def test_early_stopping_selects_best_iteration_before_patience_expires(
    data, models, patience
):
    full_model = models[BOOSTED_FULL].classifier
    val_auc_pr = staged_areas(full_model, data.val)
    n_evaluated = next(
        (
            n
            for n in range(1, len(val_auc_pr))
            if n - 1 - np.argmax(val_auc_pr[:n]) >= patience
        ),
        len(val_auc_pr),
    )
    early_stopped_model = fit_with_early_stopping(
        data, replace(SMALL_MODEL_SETTINGS.boosting, patience=patience)
    )
    pd.testing.assert_frame_equal(
        early_stopped_model.nodes,
        full_model.nodes[full_model.nodes.tree <= np.argmax(val_auc_pr[:n_evaluated])],
    )


def test_staged_average_precision_is_exact_across_arrow_batches(spark, data, models):
    model = models[BOOSTED_FULL].classifier
    expected = list(enumerate(staged_areas(model, data.val), start=1))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        assert_same_rows(
            staged_average_precision(model, data.val, range(3, 26)).collect(),
            expected[2:],
        )


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_scoring_uses_no_python_udfs(models, held_out, name):
    assert "Python" not in get_physical_plan(models[name].score(held_out))


def test_n_tasks_sets_partition_count(data):
    assert (
        replace(data, n_tasks=3)
        .laid_out.select(F.spark_partition_id())
        .distinct()
        .count()
        == 3
    )


def test_early_stopping_keeps_all_trees_without_validation_positives(data, models):
    full_model = models[BOOSTED_FULL].classifier
    negatives_df = data.val.where("is_eligible = 0")
    assert (
        fit_with_early_stopping(
            replace(data, val=negatives_df), SMALL_MODEL_SETTINGS.boosting, full_model
        ).n_trees
        == full_model.n_trees
    )


def test_training_failure_does_not_abort_other_models(data, monkeypatch):
    monkeypatch.setattr(Forest, "fit", lambda *_: 1 / 0)
    outcomes = fit_all_models(
        data, replace(SMALL_MODEL_SETTINGS, boosting=BoostingSettings(2, 1))
    )
    assert [
        name for name, outcome in outcomes.items() if isinstance(outcome, Exception)
    ] == [FOREST]


def test_fit_model_rejects_single_class_training_set(features):
    with pytest.raises(InvalidInputError, match="both classes"):
        fit_model(LOGISTIC, TrainingSet.of(features.where("is_eligible = 0")))


def test_load_best_model_follows_fallback_order(spark, workspace, models):
    def get_best_model_name():
        return store.load_best_model(workspace).name

    with pytest.raises(MissingInputError, match="train_models"):
        get_best_model_name()
    store.save_model(workspace, models[LOGISTIC])
    assert get_best_model_name() == LOGISTIC
    store.save_model(workspace, models[BOOSTED_EARLY_STOP])
    assert get_best_model_name() == BOOSTED_EARLY_STOP
    comparison_rows = [(FOREST, 0.9), (LOGISTIC, 0.3), (BOOSTED_EARLY_STOP, None)]
    workspace.write_report(
        store.COMPARISON_REPORT,
        create_small_dataframe(spark, comparison_rows, "model string, auc_pr double"),
    )
    assert get_best_model_name() == LOGISTIC
    store.withdraw_model(workspace, LOGISTIC, "it failed")
    assert get_best_model_name() == BOOSTED_EARLY_STOP


def expected_prediction(nodes, row, known_features, node_id=0):
    """Return a tree's expected prediction given `known_features`, averaging branches by weight at all other splits."""
    node = nodes[node_id]
    if node.left < 0:
        return node.value
    if node.input in known_features:
        return expected_prediction(
            nodes,
            row,
            known_features,
            node.right if row[node.input] > node.threshold else node.left,
        )
    children = [child for child in (node.left, node.right) if nodes[child].weight > 0]
    return sum(
        nodes[child].weight
        / node.weight
        * expected_prediction(nodes, row, known_features, child)
        for child in children
    )
