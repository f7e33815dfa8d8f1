"""Test early stopping on binned rows, where trees are added to the ensemble incrementally."""

from __future__ import annotations

import numpy as np
import pandas as pd

from claimwing.models import binned_boosting
from claimwing.models.boosted import BoostedTrees
from claimwing.models.early_stopping import fit_with_early_stopping
from claimwing.models.settings import BoostingSettings
from claimwing.models.training_set import TrainingSet
from tests.helpers import average_precision, column
from tests.planted import make_synthetic_features, predict_scores


def test_grows_each_tree_once_and_stops_when_patience_is_exhausted(spark, monkeypatch):
    data = TrainingSet.of(make_synthetic_features(spark))
    settings = BoostingSettings(15, 2, patience=2, binned_from_rows=0)
    full_model = BoostedTrees.fit(data, settings)
    labels = column(data.val, "is_eligible", "record_id")
    ap_scores = []
    while (
        not ap_scores or len(ap_scores) - 1 - np.argmax(ap_scores) < settings.patience
    ):
        ap_scores.append(
            average_precision(
                labels, predict_scores(full_model.first(len(ap_scores) + 1), data.val)
            )
        )
    grown_tree_ids = []
    original_grow = binned_boosting._grow
    monkeypatch.setattr(
        binned_boosting,
        "_grow",
        lambda *args: grown_tree_ids.append(args[2]) or original_grow(*args),
    )
    early_stopped_model = fit_with_early_stopping(data, settings)
    pd.testing.assert_frame_equal(
        early_stopped_model.nodes,
        full_model.nodes[full_model.nodes.tree <= np.argmax(ap_scores)],
    )
    assert (
        grown_tree_ids == list(range(len(ap_scores)))
        and settings.patience + 1 < len(grown_tree_ids) < settings.n_trees
    )
