"""Histogram-based random forest training on binned rows, growing all trees level by level.

Each task builds histograms one tree at a time so that the active histogram stays in the CPU cache. Histograms are
shuffled by tree, and only the selected splits are collected to the driver. Unless the total bin count is very large,
histograms are built only for the smaller of two sibling nodes; the other is derived by subtraction from the parent.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel

from claimwing.models.bins import Bins, bin_rows, get_hash_multiplier, draws
from claimwing.models.bundles import FeatureBundles
from claimwing.models.growing import GrowingTree, NodeRouting, SplitRule, tried_inputs
from claimwing.models.row_sets import (
    TreePath,
    assign_rows_to_nodes,
    build_split_bitsets,
    chunk_bitsets,
)
from claimwing.models.settings import ForestSettings
from claimwing.models.training_set import TrainingSet

# CDF of the Poisson(1) distribution, scaled to the 32-bit range of `draws`.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([exp(-1) / factorial(n) for n in range(12)]) * 2**32
).astype(np.uint32)

# Bootstrap counts at or above this value are rare enough that a per-row binary search is cheaper.
_RARE_BOOTSTRAP_COUNT = 5

# Above this total bin count, skip histogram subtraction and build histograms only for each node's candidate inputs.
_MAX_INHERITED_CODES = 1024

# Number of blocks a task aggregates into one histogram before moving to the next tree.
_BLOCKS_PER_BATCH = 8

# Bundling features into 256 joint codes pays off once a task has this many rows per aggregated node. Bundle size
# scales with the row count, capped so that a joint code and a class label together fit in two bytes.
_ROWS_WORTH_BUNDLING = 3000
_MAX_JOINT_CODES = 2**15

# Maps each tree index to its node routing and the candidate inputs of its open nodes.
Levels = Mapping[int, tuple[NodeRouting, np.ndarray]]


def grow_forest(
    data: TrainingSet, settings: ForestSettings, n_tried: int
) -> list[pd.DataFrame]:
    """Fit trees with `n_tried` candidate inputs per node and return their node tables for `TreeEnsemble.of_trees`."""
    bins, blocks = bin_rows(data, settings.max_bins, settings.seed)
    class_weights = (
        data.classes.balanced_negative_weight,
        data.classes.balanced_positive_weight,
    )
    rule = SplitRule(bins.n_thresholds, class_weights, settings.min_leaf_rows)
    count_type = np.min_scalar_type(len(_POISSON_CDF_THRESHOLDS) * data.n_rows)
    trees = [GrowingTree(bins) for _ in range(settings.n_trees)]

    def get_open_levels(tree_indices: Sequence[int], depth: int) -> Levels:
        sample_inputs = partial(
            tried_inputs, data.n_inputs, n_tried, seed=settings.seed, depth=depth
        )
        return {
            i: (trees[i].routes(), sample_inputs(trees[i].n_open, tree_no=i))
            for i in tree_indices
            if trees[i].n_open
        }

    grow_trees = (
        _grow_by_subtraction
        if sum(bins.n_codes) <= _MAX_INHERITED_CODES
        else _grow_by_feature_subset
    )
    grow_trees(trees, blocks, get_open_levels, bins, rule, settings, count_type)
    return [_finalize_tree(tree, rule) for tree in trees]


def compute_bootstrap_counts(keys: np.ndarray, seed: int, tree_no: int) -> np.ndarray:
    """Return the number of times each row appears in a tree's bootstrap sample."""
    return _to_poisson_counts(draws(keys, seed, tree_no))


def _to_poisson_counts(random_values: np.ndarray) -> np.ndarray:
    counts = sum(
        (random_values > threshold).view(np.uint8)
        for threshold in _POISSON_CDF_THRESHOLDS[:_RARE_BOOTSTRAP_COUNT]
    )
    tail_indices = np.flatnonzero(counts == _RARE_BOOTSTRAP_COUNT)
    counts[tail_indices] = _POISSON_CDF_THRESHOLDS.searchsorted(
        random_values[tail_indices]
    )
    return counts


def _grow_by_subtraction(
    trees: Sequence[GrowingTree],
    blocks: RDD,
    levels_of: Callable[[Sequence[int], int], Levels],
    bins: Bins,
    rule: SplitRule,
    settings: ForestSettings,
    count_type: np.dtype,
) -> None:
    """Grow the trees using histogram subtraction, caching the parent histograms on the executors."""
    n_partitions = blocks.getNumPartitions()
    merge_histograms = partial(np.add, dtype=count_type)
    bytes_per_tree = (
        2 ** max(settings.max_depth - 1, 1) * sum(bins.n_codes) * count_type.itemsize
    )
    for tree_indices in batched(
        range(len(trees)), max(settings.task_memory_mb * 2**20 // bytes_per_tree, 1)
    ):
        parent_rdd = blocks.context.emptyRDD()
        for depth in range(settings.max_depth):
            if not (levels := levels_of(tree_indices, depth)):
                break
            split_requests = {
                i: (_get_smaller_siblings(trees[i]), candidates)
                for i, (_, candidates) in levels.items()
            }
            paths = {
                i: (_build_path_to_nodes(trees[i], nodes), len(nodes))
                for i, (nodes, _) in split_requests.items()
            }
            build_histograms = partial(
                _compute_full_histograms, ways=paths, bins=bins, seed=settings.seed
            )
            histograms_rdd = blocks.mapPartitions(build_histograms).reduceByKey(
                merge_histograms, n_partitions
            )
            joined_rdd = histograms_rdd.leftOuterJoin(
                parent_rdd.mapValues(operator.itemgetter(0)), n_partitions
            )
            choose_splits = partial(
                _choose_splits_by_subtraction,
                wanted=split_requests,
                bins=bins,
                rule=rule,
                count_type=count_type,
            )
            splits_rdd = joined_rdd.map(
                choose_splits, preservesPartitioning=True
            ).persist(StorageLevel.MEMORY_AND_DISK)
            for tree_no, level in splits_rdd.mapValues(
                operator.itemgetter(1, 2)
            ).collect():
                trees[tree_no].add_level(*level)
            parent_rdd.unpersist()
            parent_rdd = splits_rdd
        parent_rdd.unpersist()


def _get_smaller_siblings(tree: GrowingTree) -> np.ndarray:
    """Return the open nodes whose histograms must be built: the root, or the smaller node of each sibling pair."""
    if not tree.depth:
        return np.arange(1)
    node_sizes = tree.sums[:2, tree.first_open :].sum(axis=0)
    return np.arange(0, tree.n_open, 2) + (node_sizes[1::2] < node_sizes[::2])


def _build_path_to_nodes(tree: GrowingTree, nodes: np.ndarray) -> TreePath:
    """Build the per-level path from the root to the open `nodes`. Split conditions are indexed by input and width."""
    n_conditions = tree.bins.n_thresholds.astype(np.intp)
    split_nodes = np.flatnonzero(tree.width)
    condition_ids = (n_conditions.cumsum() - n_conditions)[tree.input] + tree.width - 1
    nodes, path = tree.first_open + nodes, []
    for _ in range(tree.depth):
        parents = split_nodes[(nodes - 1) // 2]
        branch_ids = 2 * condition_ids[parents] + nodes - tree.left[parents]
        nodes, parent_indices = np.unique(parents, return_inverse=True)
        path.insert(0, (parent_indices, branch_ids))
    return path


def _compute_full_histograms(
    blocks: Iterator[tuple[np.ndarray, ...]],
    ways: Mapping[int, tuple[TreePath, int]],
    bins: Bins,
    seed: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield bootstrap histograms for the nodes at the end of each tree's path, shaped [class, node, column and code]."""
    inputs = zip(bins.column, bins.low, bins.n_thresholds.tolist(), strict=True)
    conditions = [
        (column, low, width) for column, low, n in inputs for width in range(1, n + 1)
    ]
    max_nodes = max(n_nodes for _, n_nodes in ways.values())
    for batch in batched(blocks, _BLOCKS_PER_BATCH):
        n_rows = sum(len(keys) for keys, _, _ in batch)
        max_codes = min(
            256 * n_rows // (_ROWS_WORTH_BUNDLING * max_nodes), _MAX_JOINT_CODES
        )
        bundles, scratch, prepared_blocks = (
            FeatureBundles.fewest(bins.n_codes, max_codes),
            np.empty((3, n_rows), np.int64),
            [],
        )
        for keys, labels, codes in batch:
            split_bitsets = build_split_bitsets(
                (codes[column] - low < width for column, low, width in conditions),
                len(keys),
            )
            cell_ids = np.stack(bundles.joint_codes(codes), axis=1) + labels[
                :, None
            ] * np.uint16(max(bundles.sizes()))
            prepared_blocks.append(
                (keys, cell_ids, chunk_bitsets(split_bitsets, max_nodes))
            )
        for tree_no, (path, n_nodes) in ways.items():
            multiplier = get_hash_multiplier(seed, tree_no)
            samples = [
                _select_sampled_rows(path, keys * multiplier, cell_ids, bitset_chunks)
                for keys, cell_ids, bitset_chunks in prepared_blocks
            ]
            yield tree_no, _accumulate_histogram(samples, n_nodes, bundles, scratch)


def _select_sampled_rows(
    path: TreePath,
    random_values: np.ndarray,
    cell_ids: np.ndarray,
    bitset_chunks: Sequence[np.ndarray],
) -> tuple[np.ndarray, ...]:
    """Return the node, histogram cell ids and bootstrap count of each sampled row that reaches the end of `path`.

    `cell_ids` encodes each row's class and joint code for every bundle.
    """
    reaches_node, nodes = assign_rows_to_nodes(path, bitset_chunks, len(random_values))
    row_indices = np.flatnonzero(
        reaches_node & (random_values > _POISSON_CDF_THRESHOLDS[0])
    )
    nodes, cell_ids, random_values = (
        array.take(row_indices, axis=0, mode="wrap")
        for array in (nodes, cell_ids, random_values)
    )
    return nodes, cell_ids, _to_poisson_counts(random_values)


def _accumulate_histogram(
    samples: Sequence[tuple], n_nodes: int, bundles: FeatureBundles, scratch: np.ndarray
) -> np.ndarray:
    """Aggregate a batch of `_select_sampled_rows` results into a histogram shaped [class, node, column and code].

    All trees reuse the `scratch` buffer, because allocating it takes about as long as building the histogram.
    """
    (nodes, cell_ids, counts), max_bundle_size = zip(*samples, strict=True), max(
        bundles.sizes()
    )
    node_offsets, flat_indices, weights = scratch[:, : sum(map(len, nodes))]
    weights = np.concatenate(counts, out=weights.view(float))
    np.concatenate(nodes, out=node_offsets)
    node_offsets *= 2 * max_bundle_size

    def build_bundle_histogram(bundle: int) -> np.ndarray:
        np.concatenate([block[:, bundle] for block in cell_ids], out=flat_indices)
        return np.bincount(
            np.add(node_offsets, flat_indices, out=flat_indices),
            weights,
            2 * n_nodes * max_bundle_size,
        ).reshape(-1, max_bundle_size)

    histograms = map(build_bundle_histogram, range(len(bundles.columns)))
    sums = bundles.by_column(histograms).reshape(n_nodes, 2, -1).swapaxes(0, 1)
    return sums.astype(np.min_scalar_type(int(sums.max())), order="C")


def _choose_splits_by_subtraction(
    joined: tuple[int, tuple],
    wanted: Mapping[int, tuple],
    bins: Bins,
    rule: SplitRule,
    count_type: np.dtype,
) -> tuple[int, tuple]:
    """Find one tree's best splits and return `(tree_no, (split node histograms, open node totals, splits))`."""
    tree_no, (child_histograms, parent_histograms) = joined
    (smaller_siblings, candidates), n_cells = wanted[tree_no], sum(bins.n_codes)
    histograms = np.empty((2, len(candidates), n_cells), count_type)
    histograms[:, smaller_siblings] = child_histograms
    if parent_histograms is not None:
        histograms[:, smaller_siblings ^ 1] = parent_histograms - child_histograms
    cell_stats = _build_split_statistics(*histograms)
    totals = cell_stats[:, :, : bins.n_codes[0]].sum(axis=2)
    input_offsets = np.cumsum([0, *bins.n_codes])[bins.column] + bins.low
    cell_offsets = (
        n_cells * np.arange(len(candidates))[:, None] + input_offsets[candidates]
    )
    splits = rule.best_splits(
        cell_stats.reshape(4, -1), cell_offsets, candidates, totals
    )
    return tree_no, (histograms[:, splits[0]], totals, splits)


def _grow_by_feature_subset(
    trees: Sequence[GrowingTree],
    blocks: RDD,
    levels_of: Callable[[Sequence[int], int], Levels],
    bins: Bins,
    rule: SplitRule,
    settings: ForestSettings,
    count_type: np.dtype,
) -> None:
    """Grow the trees from histograms of candidate inputs only, whose size is independent of categorical cardinality."""
    for depth in range(settings.max_depth):
        open_levels = levels_of(range(len(trees)), depth)
        bytes_per_tree = max(
            (
                2 * _compute_cell_offsets(bins, candidates)[1] * count_type.itemsize
                for _, candidates in open_levels.values()
            ),
            default=1,
        )
        for levels in map(
            dict,
            batched(
                open_levels.items(),
                max(settings.task_memory_mb * 2**20 // bytes_per_tree, 1),
            ),
        ):
            build_histograms = partial(
                _compute_block_histograms,
                levels=levels,
                bins=bins,
                seed=settings.seed,
                count_type=count_type,
            )
            histograms_rdd = blocks.flatMap(build_histograms).reduceByKey(
                operator.add, blocks.getNumPartitions()
            )
            for tree_no, *level in histograms_rdd.map(
                partial(_choose_splits, levels=levels, bins=bins, rule=rule)
            ).collect():
                trees[tree_no].add_level(*level)


def _compute_cell_offsets(bins: Bins, candidates: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the histogram offsets of each node's candidate inputs and the total number of cells."""
    sizes = bins.n_thresholds[candidates].astype(np.intp) + 1
    return sizes.cumsum().reshape(candidates.shape) - sizes, int(sizes.sum())


def _compute_block_histograms(
    block: tuple[np.ndarray, ...],
    levels: Levels,
    bins: Bins,
    seed: int,
    count_type: np.dtype,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's open node histograms from its bootstrap sample of the block, shaped [class, cell]."""
    keys, labels, codes = block
    for tree_no, (routes, candidates) in levels.items():
        counts = compute_bootstrap_counts(keys, seed, tree_no)
        nodes = routes.place(codes)
        first_open, (cell_offsets, n_cells) = len(routes.left) - len(
            candidates
        ), _compute_cell_offsets(bins, candidates)
        row_indices = np.flatnonzero((counts > 0) & (nodes >= first_open))
        counts = counts.take(row_indices).astype(float)
        nodes = nodes.take(row_indices).astype(np.intp) - first_open
        group_ids = nodes + labels.take(row_indices).astype(np.intp) * len(candidates)
        histogram = np.zeros(2 * n_cells)
        for inputs, start in zip(candidates.T, cell_offsets.T, strict=True):
            code = codes.take(
                (bins.column[inputs] * len(keys)).take(nodes) + row_indices
            )
            offset = np.minimum(
                code - bins.low[inputs].take(nodes),
                bins.n_thresholds[inputs].take(nodes),
            )
            histogram += np.bincount(
                np.append(start, start + n_cells).take(group_ids) + offset,
                counts,
                2 * n_cells,
            )
        yield tree_no, histogram.astype(count_type).reshape(2, n_cells)


def _choose_splits(
    counted: tuple[int, np.ndarray], levels: Levels, bins: Bins, rule: SplitRule
) -> tuple:
    """Find the best splits for one tree's open nodes."""
    tree_no, (negatives, positives) = counted
    _, candidates = levels[tree_no]
    cell_stats, (cell_offsets, _) = _build_split_statistics(
        negatives, positives
    ), _compute_cell_offsets(bins, candidates)
    totals = np.add.reduceat(cell_stats, cell_offsets.ravel(), axis=1)[
        :, :: candidates.shape[1]
    ]
    return (
        tree_no,
        totals,
        rule.best_splits(cell_stats, cell_offsets, candidates, totals),
    )


def _build_split_statistics(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return the per-class row counts and target sums for each histogram cell.

    The target is the label, whose variance is half the Gini impurity.
    """
    return np.array([negatives, positives, 0 * negatives, positives], np.int64)


def _finalize_tree(tree: GrowingTree, rule: SplitRule) -> pd.DataFrame:
    """Prune sibling leaves that predict the same class, as MLlib does, and return the tree's node table."""
    _, positive_rate = rule.weight_and_mean(tree.sums)
    predictions = (positive_rate > 0.5).astype(float)
    for node in np.flatnonzero(tree.width)[::-1]:
        left = tree.left[node]
        if predictions[left] == predictions[left + 1] and not (
            tree.width[left] or tree.width[left + 1]
        ):
            tree.width[node] = 0
    tree.gain *= 2
    weighted_counts = tree.sums[:2].T * rule.class_weights
    return tree.table(
        prediction=predictions,
        impurity=2 * positive_rate * (1 - positive_rate),
        impurityStats=weighted_counts,
    ).assign(treeWeight=1.0)
