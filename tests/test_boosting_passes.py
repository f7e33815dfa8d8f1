"""Tests for the per-pass aggregation jobs that build histograms for gradient boosting."""

from __future__ import annotations

import numpy as np
import pytest

from claimwing.models import binned_boosting
from claimwing.models.bundles import FeatureBundles
from claimwing.models.passes import make_block_aggregator


def test_aggregator_function_is_serialized_once_across_jobs(spark):
    pickle_calls = []

    class PickleCountingPow:
        def __reduce__(self):
            pickle_calls.append(1)
            return getattr, (pow, "__call__")

    compute_powers = make_block_aggregator(spark.sparkContext, PickleCountingPow())
    blocks = spark.sparkContext.parallelize([1, 2, 3], 4)
    assert [compute_powers(blocks, exp=exp).sum() for exp in (1, 2, 3)] == [
        6,
        14,
        36,
    ] and len(pickle_calls) == 1


@pytest.mark.parametrize("n_codes", [(27, 7, 256, 2, 2, 1, 85, 3), (300, 4, 5)])
def test_feature_bundling_preserves_per_feature_histograms(n_codes):
    rng = np.random.default_rng(1)
    bundles = FeatureBundles.of(n_codes)
    codes = np.array(
        [rng.integers(0, n, 900) for n in n_codes], np.min_scalar_type(max(n_codes) - 1)
    )
    groups = rng.integers(0, 6, 900)
    targets = rng.integers(-(2**34), 2**34, 900)
    expected = np.zeros((2, 6, sum(n_codes)), np.int64)
    for column, offset in zip(codes, np.cumsum([0, *n_codes[:-1]]), strict=True):
        for group, code, target in zip(groups, column, targets, strict=True):
            expected[:, group, offset + code] += (1, target)
    assert len(bundles.columns) < len(n_codes)
    assert np.array_equal(
        binned_boosting._accumulate_histogram(
            groups, 6, codes, targets.astype(float), bundles
        ),
        expected,
    )
