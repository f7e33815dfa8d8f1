"""Tests that the random forest and boosted trees derive their bins from shared value counts."""

from __future__ import annotations

from claimwing.models.bins import bin_rows
from claimwing.models.training_set import TrainingSet
from tests.planted import make_synthetic_features


def test_training_value_counts_are_computed_once_across_bin_counts(spark, monkeypatch):
    training_set = TrainingSet.of(make_synthetic_features(spark))
    calls = []
    original_unpivot = type(training_set.compact).unpivot
    monkeypatch.setattr(
        type(training_set.compact),
        "unpivot",
        lambda *args: calls.append(1) or original_unpivot(*args),
    )
    max_code_counts = [
        max(bin_rows(training_set, max_bins, seed=1)[0].n_codes)
        for max_bins in (4, 256)
    ]
    assert max_code_counts == [4, 30] and len(calls) == 1
