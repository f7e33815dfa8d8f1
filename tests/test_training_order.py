"""Tests for the order in which the four models are fitted when the training set is treated as large."""

from __future__ import annotations

from claimwing.models import training
from claimwing.models.settings import (
    BOOSTED_FULL,
    FOREST,
    LOGISTIC,
    BoostingSettings,
    ForestSettings,
    ModelSettings,
)
from claimwing.models.store import DelayModel
from claimwing.models.training_set import TrainingSet
from tests.planted import make_synthetic_features


def test_boosting_starts_after_logistic_and_forest_finish(spark, monkeypatch):
    finished = set()
    finished_before = {}
    original_fit = training._fit

    def fit_spy(name, *args, **kwargs):
        finished_before[name] = set(finished)
        classifier = original_fit(name, *args, **kwargs)
        finished.add(name)
        return classifier

    monkeypatch.setattr(training, "_fit", fit_spy)
    forest_settings = ForestSettings(2, 2, binned_from_rows=0)
    boosting_settings = BoostingSettings(2, 2, binned_from_rows=0)
    training_set = TrainingSet.of(make_synthetic_features(spark))
    results = training.fit_all_models(
        training_set, ModelSettings(forest=forest_settings, boosting=boosting_settings)
    )
    assert [type(result) for result in results.values()] == [DelayModel] * 4
    assert finished_before[BOOSTED_FULL] == {LOGISTIC, FOREST}
