"""Tests for the average precision bounds that prune candidate tree counts in early stopping."""

from __future__ import annotations

import pytest

from claimwing.models import early_stopping
from claimwing.models.boosted import BoostedTrees
from claimwing.models.settings import BoostingSettings
from claimwing.models.training_set import TrainingSet
from tests.planted import make_synthetic_features

SETTINGS = BoostingSettings(n_trees=8, max_depth=5, learning_rate=0.3)
TREE_COUNTS = range(1, 9)


@pytest.fixture(scope="module")
def fitted(spark):
    training_set = TrainingSet.of(make_synthetic_features(spark))
    model = BoostedTrees.fit(training_set, SETTINGS)
    return (
        training_set,
        model,
        dict(
            early_stopping.staged_average_precision(
                model, training_set.val, TREE_COUNTS
            ).collect()
        ),
    )


@pytest.mark.parametrize("n_bins", [40, 2**16])
def test_bounds_contain_average_precision_for_coarse_and_fine_bins(
    fitted, monkeypatch, n_bins
):
    training_set, model, avg_precisions = fitted
    monkeypatch.setattr(early_stopping, "_SCORE_BINS", n_bins)
    bounds = early_stopping.compute_staged_bounds(model, training_set.val, TREE_COUNTS)
    assert all(
        bounds[n][0] - 1e-12 <= avg_precisions[n] <= bounds[n][1] + 1e-12
        for n in TREE_COUNTS
    )


def test_finds_best_tree_count_without_evaluating_all_candidates(fitted, monkeypatch):
    (training_set, model, avg_precisions), evaluated_counts, evaluate = (
        fitted,
        [],
        early_stopping.staged_average_precision,
    )
    monkeypatch.setattr(
        early_stopping,
        "staged_average_precision",
        lambda *args: evaluated_counts.extend(args[2]) or evaluate(*args),
    )
    assert early_stopping.fit_with_early_stopping(
        training_set, SETTINGS, model
    ).n_trees == max(TREE_COUNTS, key=avg_precisions.get)
    assert len(evaluated_counts) < len(TREE_COUNTS)
