"""Tests for histogram subtraction in random forest training."""

from __future__ import annotations

import pandas as pd

from claimwing.models import binned_forest
from claimwing.models.settings import ForestSettings
from claimwing.models.training_set import TrainingSet
from tests.planted import make_synthetic_features


def test_histogram_subtraction_produces_identical_forest(spark, monkeypatch):
    monkeypatch.setattr(binned_forest, "_ROWS_WORTH_BUNDLING", 1000)
    training_set = TrainingSet.of(make_synthetic_features(spark))
    settings = ForestSettings(3, 4)
    nodes_with_subtraction = pd.concat(
        binned_forest.grow_forest(training_set, settings, 3)
    )
    monkeypatch.setattr(binned_forest, "_MAX_INHERITED_CODES", 0)
    pd.testing.assert_frame_equal(
        pd.concat(binned_forest.grow_forest(training_set, settings, 3)),
        nodes_with_subtraction,
        check_exact=True,
    )
