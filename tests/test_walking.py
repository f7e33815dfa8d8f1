"""Tests for vectorized scoring of large ensembles, one batch and one tree at a time."""

from __future__ import annotations

import pytest

from claimwing.models import trees
from claimwing.models.boosted import BoostedTrees
from claimwing.models.forest import Forest
from claimwing.models.settings import BoostingSettings, ForestSettings
from claimwing.models.training_set import TrainingSet
from tests.helpers import get_physical_plan, session_settings
from tests.planted import make_synthetic_features, predict_scores


@pytest.fixture(scope="module")
def data(spark):
    return TrainingSet.of(make_synthetic_features(spark))


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (Forest, ForestSettings(10)),
        (Forest, ForestSettings(2, 0)),
        (BoostedTrees, BoostingSettings(4)),
    ],
)
def test_vectorized_scores_match_mllib(spark, data, monkeypatch, kind, settings):
    ensemble = kind.fit(data, settings)
    expected = predict_scores(ensemble, data.val)
    schema = ensemble.score(data.val).schema
    monkeypatch.setattr(trees, "_MAX_NODES_ROW_BY_ROW", 0)
    assert (
        "ArrowEvalPython" in get_physical_plan(ensemble.score(data.val))
        and ensemble.score(data.val).schema == schema
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        assert predict_scores(ensemble, data.val) == pytest.approx(expected, abs=1e-12)
    assert ensemble.score(data.val.filter("record_id < 0")).collect() == []
