"""Tests for per-task histogram computation at one level of a random forest, using synthetic binned rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from claimwing.models import binned_forest
from claimwing.models.bins import Bins
from claimwing.models.bundles import FeatureBundles
from claimwing.models.growing import GrowingTree

SEED = 7


def make_bins(n_values):
    return Bins.of(
        [np.arange(n) + 0.5 for n in (31, 31, 23, 11, 6, 1, 0)], [n_values, 4]
    )


def random_block(bins, n_rows):
    rng = np.random.default_rng(n_rows)
    keys = rng.integers(2**32, size=n_rows, dtype=np.uint32) | 1
    labels = rng.integers(0, 2, n_rows, np.uint8)
    return (
        keys,
        labels,
        np.array([rng.integers(0, n, n_rows) for n in bins.n_codes], bins.low.dtype),
    )


def random_tree(bins, depth, split_share):
    rng = np.random.default_rng(depth)
    tree = GrowingTree(bins)
    for _ in range(depth):
        nodes = np.union1d(
            np.flatnonzero(rng.random(tree.n_open) < split_share), [tree.n_open - 1]
        )
        split_features = rng.choice(
            len(bins.column), len(nodes), p=bins.n_thresholds / bins.n_thresholds.sum()
        )
        widths = 1 + rng.integers(bins.n_thresholds[split_features])
        totals = rng.integers(50, 99, (4, tree.n_open))
        right_totals = rng.integers(25, 50, (4, len(nodes)))
        tree.add_level(
            totals, (nodes, split_features, widths, np.ones(len(nodes)), right_totals)
        )
    return tree


def compute_histograms(tree, blocks, n_trees):
    nodes = binned_forest._get_smaller_siblings(tree)
    paths_by_tree = dict.fromkeys(
        range(n_trees), (binned_forest._build_path_to_nodes(tree, nodes), len(nodes))
    )
    return binned_forest._compute_full_histograms(
        iter(blocks), paths_by_tree, tree.bins, SEED
    )


@pytest.mark.parametrize("n_values", [5, 256, 300])
@pytest.mark.parametrize("block_sizes", [(1,), (40_000, 203)])
@pytest.mark.parametrize(
    ("depth", "split_share"), [(0, 1), (1, 1), (4, 0.7), (10, 1), (20, 0.5)]
)
def test_level_histograms_match_row_by_row_counts(
    depth, split_share, block_sizes, n_values
):
    bins = make_bins(n_values)
    tree = random_tree(bins, depth, split_share)
    blocks = [random_block(bins, n_rows) for n_rows in block_sizes]
    keys, labels, codes = map(np.hstack, zip(*blocks, strict=True))
    bin_indices = codes + np.cumsum([0, *bins.n_codes[:-1]])[:, None]
    histograms = dict(compute_histograms(tree, blocks, 2))
    for tree_index in range(2):
        expected = np.zeros((2, len(tree.left), sum(bins.n_codes)), int)
        counts = binned_forest.compute_bootstrap_counts(keys, SEED, tree_index)
        np.add.at(expected, (labels, tree.routes().place(codes), bin_indices), counts)
        assert np.array_equal(
            histograms[tree_index],
            expected[:, tree.first_open + binned_forest._get_smaller_siblings(tree)],
        )


def test_deep_level_uses_less_memory_than_one_row_bitmap_per_node():
    bins, n_rows = make_bins(5), 128_000
    tree = random_tree(bins, 9, split_share=1)
    histograms = compute_histograms(tree, [random_block(bins, n_rows)], 2)
    next(histograms)
    tracemalloc.start()
    try:
        next(histograms)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < tree.n_open // 2 * n_rows // 8


def test_poisson_count_equals_number_of_cdf_thresholds_exceeded():
    thresholds = binned_forest._POISSON_CDF_THRESHOLDS
    draws = np.concatenate(
        [thresholds - 1, thresholds, thresholds + 1, np.uint32([0, 2**32 - 1])]
    )
    assert (
        binned_forest._to_poisson_counts(draws).tolist()
        == (draws[:, None] > thresholds).sum(axis=1).tolist()
    )


def test_fewest_bundles_minimizes_bundle_size():
    assert FeatureBundles.of([32] * 4, 2**15).sizes() == [2**15, 32]
    assert FeatureBundles.fewest([32] * 4, 2**15).sizes() == [1024, 1024]
    assert FeatureBundles.fewest([300, 2, 1], 0).sizes() == [300, 2, 1]
