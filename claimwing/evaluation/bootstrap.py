"""Uncertainty in model selection, estimated with a Poisson bootstrap over flights.

A flight's count in each resample is derived from a hash of its id, so it is the same across models and tasks, and
resampled rows are never stored or shuffled. Scores are range-partitioned into slices. The first pass sums each slice's
counts per resample. The second computes the slice's contribution to each exact average precision, using the totals of
the higher-scoring slices. A score shared by many rows gets its own slice, for which only the totals are needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwing.config import LABEL, SEED
from claimwing.evaluation.curves import compute_ranking_metrics
from claimwing.functions.hashing import combine_hashes
from claimwing.functions.numeric import ratio_or_zero, deterministic_sum
from claimwing.operators.ordered import (
    SLICE_COLUMN,
    estimate_range_boundaries,
    with_slice,
)
from claimwing.operators.sampling import random_key
from claimwing.session import materialize, get_shuffle_partitions

N_RESAMPLES = 1000

_MAX_COUNTS_PER_BATCH = 1 << 18
_DRAW_BITS = 53

# Inverse CDF sampling: a uniform draw below the k-th threshold maps to a Poisson count of at most k.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(17)]) * 2**_DRAW_BITS
).astype(np.uint64)


def bootstrap_model_comparison(
    scores: DataFrame, n_draws: int = N_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return the average precision, its 95% confidence interval and the win share of each model with positives."""
    model_metrics = materialize(
        compute_ranking_metrics(scores, ["model"]).filter(F.col("n_positive") > 0)
    )
    area = F.col("area")
    draw_window = Window.partitionBy("draw")
    draws = model_metrics.join(
        bootstrap_average_precision(scores, n_draws, seed), "model"
    )
    draws = draws.withColumn(
        "wins", (area == F.max(area).over(draw_window)).cast("int")
    )
    return (
        draws.withColumn("share", F.col("wins") / F.sum("wins").over(draw_window))
        .groupBy("model", "n_rows", "auc_pr")
        .agg(
            F.count("*").alias("n_draws"),
            F.percentile(area, 0.025).alias("auc_pr_low"),
            F.percentile(area, 0.975).alias("auc_pr_high"),
            (deterministic_sum(F.col("share")) / n_draws).alias("win_share"),
        )
    )


def bootstrap_average_precision(
    scores: DataFrame, n_draws: int, seed: int
) -> DataFrame:
    """Return the exact average precision per model and `draw` as `area`, or 0 if the draw has no positives."""

    def compute_slice_totals(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        labels = rows[LABEL].to_numpy()
        sums = np.hstack(
            [
                (counts.sum(axis=1), counts @ labels)
                for _, counts in _iter_count_batches(rows, n_draws)
            ]
        )
        return _build_draw_table(key, rows=sums[0], positives=sums[1])

    def compute_slice_precisions(
        key: tuple[pa.Scalar, ...], rows: pa.Table, offsets: pa.Table
    ) -> pa.Table:
        return _build_draw_table(
            key, precisions=_sum_precisions(rows, offsets.sort_by("draw"))
        )

    sliced_scores = materialize(_assign_score_slices(scores, seed))
    key_schema = f"model string, {SLICE_COLUMN} int, draw bigint"
    is_tie = F.col(SLICE_COLUMN) % 2 == 1
    n_partitions = get_shuffle_partitions(scores.sparkSession)
    salted = sliced_scores.withColumn(
        "salt", F.when(is_tie, F.pmod("flight_key", F.lit(n_partitions)))
    )
    salted = salted.repartition(n_partitions, "model", SLICE_COLUMN, "salt").groupBy(
        "model", SLICE_COLUMN, "salt"
    )
    totals = salted.applyInArrow(
        compute_slice_totals, f"{key_schema}, rows bigint, positives bigint"
    ).groupBy("model", SLICE_COLUMN, "draw")
    totals = totals.agg(
        F.sum("rows").alias("rows"), F.sum("positives").alias("positives")
    )
    descending_window = Window.partitionBy("model", "draw").orderBy(
        F.desc(SLICE_COLUMN)
    )
    offset_columns = {
        f"{name}_above": F.sum(name).over(descending_window) - F.col(name)
        for name in ("rows", "positives")
    }
    totals = materialize(totals.withColumns(offset_columns))

    range_inputs = [
        df.filter(~is_tie).repartition(n_partitions, "model", SLICE_COLUMN)
        for df in (sliced_scores, totals)
    ]
    cogrouped = (
        range_inputs[0]
        .groupBy("model", SLICE_COLUMN)
        .cogroup(range_inputs[1].groupBy("model", SLICE_COLUMN))
    )
    range_precisions = cogrouped.applyInArrow(
        compute_slice_precisions, f"{key_schema}, precisions double"
    )
    tie_precision = ratio_or_zero(
        F.col("positives_above") + F.col("positives"),
        F.col("rows_above") + F.col("rows"),
    )
    precision_sum = deterministic_sum(
        F.coalesce("precisions", F.col("positives") * tie_precision)
    )
    slices = totals.join(range_precisions, ["model", SLICE_COLUMN, "draw"], "left")
    return slices.groupBy("model", "draw").agg(
        ratio_or_zero(precision_sum, F.sum("positives")).alias("area")
    )


def poisson_counts(flight_keys: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Return independent Poisson(1) counts, indexed by [draw, flight], that depend only on the key and the draw."""
    hashes = combine_hashes(
        [draws.astype(np.uint64)[:, None], flight_keys.view(np.uint64)]
    )
    return _POISSON_CDF_THRESHOLDS.searchsorted(
        hashes >> (64 - _DRAW_BITS), side="right"
    )


def _assign_score_slices(scores: DataFrame, seed: int) -> DataFrame:
    """Assign even slice ids to scores between range boundaries and odd ids to scores equal to a boundary."""
    boundaries = estimate_range_boundaries(scores, "p_delay")
    keyed_scores = scores.select(
        "model",
        "p_delay",
        LABEL,
        random_key("flight_id", seed, "bootstrap").alias("flight_key"),
    )
    is_boundary = F.col("p_delay").isin(boundaries).cast("int")
    return with_slice(keyed_scores, "p_delay", boundaries).withColumn(
        SLICE_COLUMN, 2 * F.col(SLICE_COLUMN) - is_boundary
    )


def _iter_count_batches(
    rows: pa.Table, n_draws: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    keys = rows["flight_key"].to_numpy()
    for draws in np.array_split(
        np.arange(n_draws),
        min(n_draws, len(keys) * n_draws // _MAX_COUNTS_PER_BATCH + 1),
    ):
        yield draws, poisson_counts(keys, draws)


def _sum_precisions(rows: pa.Table, offsets: pa.Table) -> np.ndarray:
    """For each draw, sum the precision at the score of every positive in the slice."""
    rows = rows.sort_by([("p_delay", "descending"), ("flight_key", "ascending")])
    labels = rows[LABEL].to_numpy()
    negated_scores = -rows["p_delay"].to_numpy()
    tie_ends = (
        negated_scores.searchsorted(negated_scores[labels == 1], side="right") - 1
    )
    sums = []
    for draws, counts in _iter_count_batches(rows, offsets.num_rows):
        predicted_positives = (
            offsets["rows_above"].to_numpy()[draws, None]
            + counts.cumsum(axis=1)[:, tie_ends]
        )
        true_positives = (
            offsets["positives_above"].to_numpy()[draws, None]
            + (counts * labels).cumsum(axis=1)[:, tie_ends]
        )
        sums.append(
            (counts[:, labels == 1] * true_positives / predicted_positives.clip(1)).sum(
                axis=1
            )
        )
    return np.concatenate(sums)


def _build_draw_table(key: tuple[pa.Scalar, ...], **metrics: np.ndarray) -> pa.Table:
    n_draws = len(next(iter(metrics.values())))
    key_columns = {
        "model": pa.repeat(key[0], n_draws),
        SLICE_COLUMN: pa.repeat(key[1], n_draws),
        "draw": np.arange(n_draws),
    }
    return pa.table(key_columns | metrics)
