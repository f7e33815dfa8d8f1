"""Early stopping for gradient-boosted trees, based on validation average precision.

Evaluating every iteration multiplies the validation rows by the number of trees. To limit that cost, score histograms
first bound each iteration's average precision, and the exact metric is computed only for those that could be the best.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.config import LABEL
from claimwing.evaluation.packed import (
    PACKED_SCHEMA,
    pack_score_counts,
    packed_average_precision,
    sample_rows_for_boundaries,
)
from claimwing.models.binned_boosting import boost
from claimwing.models.boosted import BoostedTrees
from claimwing.models.probability import probability
from claimwing.models.settings import BoostingSettings
from claimwing.models.training_set import TrainingSet
from claimwing.models.walking import USED_INPUTS_COLUMN, TreeTraversals
from claimwing.operators.frames import collect_bounded
from claimwing.operators.ordered import estimate_range_boundaries
from claimwing.session import materialize, get_shuffle_partitions

# MLlib cannot add trees to a fitted model, so a model with too few trees is refitted with this many times as many.
_REGROWTH_FACTOR = 4

# Total number of score bins, divided among the iterations evaluated together. More bins only tighten the bounds.
_SCORE_BINS = 2**21

# Well above the floating-point error in the average precision or its bounds.
_ROUNDING_TOLERANCE = 1e-9


def fit_with_early_stopping(
    data: TrainingSet, settings: BoostingSettings, grown: BoostedTrees | None = None
) -> BoostedTrees:
    """Boost until average precision has not improved for `patience` iterations, then truncate to the best iteration.

    Training cannot stop within `patience` iterations of the current best, so those are evaluated together. Reuses the
    trees in `grown`, if given. If the validation set has no positives, the metric is undefined and all trees are kept.
    """
    if data.val.filter(F.col(LABEL) == 1).isEmpty():
        return grown or BoostedTrees.fit(data, settings)
    if grown is None and data.n_rows >= settings.binned_from_rows:
        with closing(boost(data, settings)) as tree_iterator:
            trees = []

            def extend_model(n_needed: int) -> BoostedTrees:
                trees.extend(islice(tree_iterator, n_needed - len(trees)))
                return BoostedTrees.of_trees(
                    data.val.sparkSession, trees, data.n_inputs
                )

            return _select_best_iteration(extend_model, data.val, settings)

    def refit_if_needed(n_needed: int) -> BoostedTrees:
        nonlocal grown
        if grown is None or grown.n_trees < n_needed:
            n_to_fit = max(
                2 * n_needed, _REGROWTH_FACTOR * grown.n_trees if grown else 0
            )
            grown = BoostedTrees.fit(
                data, replace(settings, n_trees=min(n_to_fit, settings.n_trees))
            )
        return grown

    return _select_best_iteration(refit_if_needed, data.val, settings)


def staged_average_precision(
    model: BoostedTrees, encoded: DataFrame, counts: Sequence[int]
) -> DataFrame:
    """Compute the exact average precision (`auc_pr`) of the first `n_trees` trees for each of the ascending `counts`."""
    traversals = TreeTraversals.of(model.nodes[model.nodes.tree < counts[-1]])
    boundaries = estimate_range_boundaries(
        materialize(
            traversals.score(sample_rows_for_boundaries(encoded), probability).select(
                "p_delay"
            )
        ),
        "p_delay",
    )
    pack_partition = partial(
        _pack_score_counts, walks=traversals, counts=counts, cuts=np.array(boundaries)
    )
    packed_df = (
        traversals.with_used(encoded)
        .select(USED_INPUTS_COLUMN, LABEL)
        .mapInArrow(pack_partition, PACKED_SCHEMA)
    )
    return packed_average_precision(packed_df, boundaries).select(
        F.col("variant").alias("n_trees"), "auc_pr"
    )


def compute_staged_bounds(
    model: BoostedTrees, encoded: DataFrame, counts: Sequence[int]
) -> dict[int, tuple[float, float]]:
    """Compute lower and upper bounds on each `staged_average_precision` value. Requires at least one positive row."""
    traversals = TreeTraversals.of(model.nodes[model.nodes.tree < counts[-1]])
    build_histograms = partial(
        _compute_score_histograms,
        walks=traversals,
        counts=counts,
        n_bins=max(_SCORE_BINS // len(counts), 1),
    )
    histograms_df = (
        traversals.with_used(encoded)
        .select(USED_INPUTS_COLUMN, LABEL)
        .mapInArrow(build_histograms, "n_trees bigint, histogram binary")
    )
    histograms_rdd = histograms_df.rdd.mapValues(partial(np.frombuffer, dtype=np.int64))
    return (
        histograms_rdd.reduceByKey(operator.add)
        .mapValues(_compute_average_precision_bounds)
        .collectAsMap()
    )


def _select_best_iteration(
    get_model: Callable[[int], BoostedTrees], val: DataFrame, settings: BoostingSettings
) -> BoostedTrees:
    """Apply the early stopping rule. `get_model(n)` must return a model with at least `n` trees."""
    n_evaluated = 0
    best_n_trees = 1
    best_auc_pr = -1.0
    while n_evaluated < (
        n_needed := min(best_n_trees + settings.patience, settings.n_trees)
    ):
        model = get_model(n_needed)
        bounds = compute_staged_bounds(model, val, range(n_evaluated + 1, n_needed + 1))
        cutoff = (
            max(best_auc_pr, *(lower for lower, _ in bounds.values()))
            - _ROUNDING_TOLERANCE
        )
        if candidates := sorted(
            n_trees for n_trees, (_, upper) in bounds.items() if upper >= cutoff
        ):
            metrics_df = staged_average_precision(model, val, candidates)
            for n_trees, auc_pr in sorted(
                collect_bounded(metrics_df, len(candidates), "boosting stages")
            ):
                if auc_pr > best_auc_pr:
                    best_n_trees, best_auc_pr = n_trees, auc_pr
        n_evaluated = n_needed
    return model.first(best_n_trees)


def _iter_staged_scores(
    batches: Iterator[pa.RecordBatch], walks: TreeTraversals, counts: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield `(n_trees, scores, labels)` for each batch and each tree count in `counts`."""
    for batch in batches:
        labels = batch[LABEL].to_numpy()
        log_odds = np.zeros(batch.num_rows)
        for n_trees, leaf_values in enumerate(
            walks.leaf_values(batch[USED_INPUTS_COLUMN]), start=1
        ):
            log_odds += leaf_values
            if n_trees in counts:
                yield n_trees, probability(log_odds), labels


def _pack_score_counts(
    batches: Iterator[pa.RecordBatch],
    walks: TreeTraversals,
    counts: Sequence[int],
    cuts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    return (
        pack_score_counts(*stage, cuts)
        for stage in _iter_staged_scores(batches, walks, counts)
    )


def _compute_score_histograms(
    batches: Iterator[pa.RecordBatch],
    walks: TreeTraversals,
    counts: Sequence[int],
    n_bins: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one histogram of the partition's rows per tree count, laid out as [score bin, class]."""
    histograms = defaultdict(lambda: np.zeros(2 * (n_bins + 1), np.int64))
    for n_trees, scores, labels in _iter_staged_scores(batches, walks, counts):
        np.add.at(
            histograms[n_trees], 2 * (scores * n_bins).astype(np.intp) + labels, 1
        )
    for n_trees, histogram in histograms.items():
        yield pa.record_batch(
            {"n_trees": [n_trees], "histogram": [histogram.tobytes()]}
        )


def _compute_average_precision_bounds(histogram: np.ndarray) -> tuple[float, float]:
    """Bound average precision by ranking each bin's positives after (lower) or before (upper) all its negatives."""
    negatives, positives = histogram.reshape(-1, 2)[::-1].T
    tp = positives.cumsum()
    fp = negatives.cumsum()
    has_positives = positives > 0
    lower = (tp - (positives - 1) / 2)[has_positives] / (tp + fp)[has_positives]
    upper = tp[has_positives] / (tp + fp - negatives)[has_positives]
    return tuple(
        float(np.average(precision, weights=positives[has_positives]))
        for precision in (lower, upper)
    )
