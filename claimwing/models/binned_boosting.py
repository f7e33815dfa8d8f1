"""Histogram-based gradient boosting on binned rows, with one Spark job per tree level.

Each tree is fitted to the pseudo-residuals of the preceding trees, scaled to match MLlib's GBT implementation.
Histograms are built only for the smaller of two sibling nodes; the other is derived by subtraction from the parent.
A categorical feature uses one histogram for all its one-hot inputs, and low-cardinality features are bundled.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel

from claimwing.models.bins import Bins, bin_rows, draws
from claimwing.models.bundles import FeatureBundles
from claimwing.models.growing import GrowingTree, NodeRouting, SplitRule, tried_inputs
from claimwing.models.passes import make_block_aggregator
from claimwing.models.probability import probability
from claimwing.models.settings import BoostingSettings
from claimwing.models.training_set import TrainingSet

# Caching updated log-odds costs more than reapplying a few trees to the cached values on each pass.
_TREES_PER_CACHE = 5
_TREES_PER_CHECKPOINT = 50

# Above this many partitions, histograms are merged on the executors before being sent to the driver.
_FAN_IN = 64

# One entry per fitted tree: its `NodeRouting` fields and each node's contribution to the log-odds.
BoostingSteps = Sequence[tuple[tuple, np.ndarray]]


def boost(data: TrainingSet, settings: BoostingSettings) -> Iterator[pd.DataFrame]:
    """Fit trees lazily, yielding each node table in the format expected by `TreeEnsemble.of_trees`."""
    bins, blocks = bin_rows(data, settings.max_bins, settings.seed)
    # Targets are in [-4, 4], and their fixed-point sum over all rows must fit in 63 bits.
    fixed_point_scale = 2 ** min(32, 60 - data.n_rows.bit_length())
    rule = SplitRule(
        bins.n_thresholds,
        (1.0, data.classes.positive_ratio_weight),
        settings.min_leaf_rows,
        fixed_point_scale,
    )
    cached_rdds = [
        blocks.map(lambda block: (*block, np.zeros(len(block[0])))).persist(
            StorageLevel.MEMORY_AND_DISK
        )
    ]
    aggregate_blocks = make_block_aggregator(
        blocks.context,
        partial(_compute_block_histograms, bundles=FeatureBundles.of(bins.n_codes)),
    )
    steps = ()
    try:
        for tree_no in range(settings.n_trees):
            if len(steps) == _TREES_PER_CACHE:
                cached_rdds.append(
                    cached_rdds[-1]
                    .map(partial(_update_log_odds, steps=steps))
                    .persist(StorageLevel.MEMORY_AND_DISK)
                )
                steps = ()
                if tree_no % _TREES_PER_CHECKPOINT == 0:
                    cached_rdds[-1].checkpoint()
            tree = _grow(
                partial(aggregate_blocks, cached_rdds[-1]),
                steps,
                tree_no,
                bins,
                rule,
                settings,
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            (weight, mean), tree_weight = rule.weight_and_mean(tree.sums), (
                settings.learning_rate if tree_no else 1.0
            )
            steps += ((tuple(tree.routes()), 2 * tree_weight * mean),)
            # Split gains can be computed from the means, so sums of squared targets are not tracked.
            nan_values = np.full(len(mean), np.nan)
            nodes = tree.table(
                prediction=mean,
                impurity=nan_values,
                impurityStats=np.c_[weight, weight * mean, nan_values],
            )
            yield nodes.assign(treeWeight=tree_weight)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _grow(
    of_tasks: Callable[..., RDD],
    steps: BoostingSteps,
    tree_no: int,
    bins: Bins,
    rule: SplitRule,
    settings: BoostingSettings,
) -> GrowingTree:
    tree = GrowingTree(bins)
    n_inputs = len(bins.column)
    n_cells = sum(bins.n_codes)
    n_candidates = math.ceil(settings.input_share * n_inputs)
    input_offsets = np.cumsum([0, *bins.n_codes])[bins.column] + bins.low
    # The first tree fits labels of -1 and 1. Later trees fit the negative gradient of twice the log loss with respect
    # to half the log-odds.
    scale = (4.0 if tree_no else 2.0) * rule.unit
    sampling_kwargs = {
        "row_share": settings.row_share,
        "seed": settings.seed,
        "tree_no": tree_no,
    }

    def build_histograms(nodes: np.ndarray) -> np.ndarray:
        return _sum_histograms(
            of_tasks(
                steps=steps,
                routes=tuple(tree.routes()),
                nodes=nodes,
                scale=scale,
                **sampling_kwargs,
            )
        )

    histograms = build_histograms(np.arange(1))
    while True:
        totals = histograms[:, :, : bins.n_codes[0]].sum(axis=2)
        candidates = tried_inputs(
            n_inputs, n_candidates, tree.n_open, settings.seed, tree_no, tree.depth
        )
        cell_offsets = (
            n_cells * np.arange(tree.n_open)[:, None] + input_offsets[candidates]
        )
        splits = rule.best_splits(
            histograms.reshape(4, -1), cell_offsets, candidates, totals
        )
        tree.add_level(
            totals,
            splits if settings.max_depth else tuple(array[..., :0] for array in splits),
        )
        if tree.depth == settings.max_depth or not tree.n_open:
            return tree
        node_sizes = tree.sums[:2, tree.first_open :].sum(axis=0)
        smaller_siblings = np.arange(0, tree.n_open, 2) + (
            node_sizes[1::2] < node_sizes[::2]
        )
        parent_histograms = histograms[:, splits[0]]
        child_histograms = build_histograms(tree.first_open + smaller_siblings)
        histograms = np.empty((4, tree.n_open, n_cells), np.int64)
        histograms[:, smaller_siblings], histograms[:, smaller_siblings ^ 1] = (
            child_histograms,
            parent_histograms - child_histograms,
        )


def _sum_histograms(histograms: RDD) -> np.ndarray:
    if (n_partitions := histograms.getNumPartitions()) <= _FAN_IN:
        return histograms.reduce(operator.add)
    return histograms.treeReduce(
        operator.add, math.ceil(math.log(n_partitions, _FAN_IN))
    )


def _update_log_odds(
    block: tuple[np.ndarray, ...], steps: BoostingSteps
) -> tuple[np.ndarray, ...]:
    keys, labels, codes, log_odds = block
    for routes, node_values in steps:
        log_odds = log_odds + node_values.take(NodeRouting(*routes).place(codes))
    return keys, labels, codes, log_odds


def _compute_block_histograms(
    block: tuple[np.ndarray, ...],
    steps: BoostingSteps,
    routes: tuple,
    nodes: np.ndarray,
    bundles: FeatureBundles,
    scale: float,
    row_share: float,
    seed: int,
    tree_no: int,
) -> np.ndarray:
    """Build histograms for `nodes` from the tree's subsample of the block, shaped [statistic, node, column and code]."""
    keys, _, codes, _ = block
    routes = NodeRouting(*routes)
    n_groups = 2 * len(nodes)
    position_by_node = np.full(len(routes.left), n_groups, np.min_scalar_type(n_groups))
    position_by_node[nodes] = np.arange(len(nodes))
    node_positions = position_by_node.take(routes.place(codes))
    row_indices = np.flatnonzero(
        (node_positions < n_groups)
        & (draws(keys, seed, tree_no) < round(row_share * 2**32))
    )
    _, labels, codes, log_odds = _update_log_odds(
        tuple(array.take(row_indices, axis=-1) for array in block), steps
    )
    targets = np.rint((labels - probability(log_odds)) * scale)
    group_ids = labels.astype(np.intp) * len(nodes) + node_positions.take(row_indices)
    return _accumulate_histogram(group_ids, n_groups, codes, targets, bundles).reshape(
        4, len(nodes), -1
    )


def _accumulate_histogram(
    group_ids: np.ndarray,
    n_groups: int,
    codes: np.ndarray,
    targets: np.ndarray,
    bundles: FeatureBundles,
) -> np.ndarray:
    """Return row counts and target sums, shaped [statistic, group, column and code].

    Both are accumulated in one pass as the real and imaginary parts of a complex number.
    """
    histograms = bundles.zeros(n_groups, complex)
    increments = 1 + 1j * targets
    group_offsets = group_ids * histograms.shape[2]
    for histogram, joint_codes in zip(
        histograms, bundles.joint_codes(codes), strict=True
    ):
        np.add.at(histogram.ravel(), group_offsets + joint_codes, increments)
    sums = bundles.by_column(histograms)
    return np.array([sums.real, sums.imag], np.int64)
