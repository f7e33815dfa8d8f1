"""Exact average precision for many scoring variants of the same rows.

Scores are shuffled as arrays, one per batch and slice of the score range. Each slice is compacted to the few
thresholds that affect average precision before the standard score curve is built.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.config import SEED
from claimwing.evaluation.curves import average_precision, build_curve_from_counts
from claimwing.session import materialize, get_shuffle_partitions

PACKED_SCHEMA = "variant bigint, slice bigint, threshold array<double>, rows array<bigint>, positives array<bigint>"
_SCORE_COUNTS_SCHEMA = "variant bigint, threshold double, rows bigint, positives bigint"

# Slice boundaries only affect load balancing, so a sample of this many rows per shuffle partition is enough.
_SAMPLES_PER_PARTITION = 1000


def sample_rows_for_boundaries(df: DataFrame) -> DataFrame:
    """Sample the rows whose scores are used to estimate the slice boundaries."""
    sample_size = _SAMPLES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return df.sample(sample_size / max(df.count(), sample_size), seed=SEED)


def pack_score_counts(
    variant: int, scores: np.ndarray, labels: np.ndarray, cuts: np.ndarray
) -> pa.RecordBatch:
    """Count a batch's rows and positives per distinct score for one variant, packed into one row per slice."""
    thresholds, rows = np.unique(scores, return_counts=True)
    positives = np.bincount(
        thresholds.searchsorted(scores[labels == 1]), minlength=len(thresholds)
    )
    slices, starts = np.unique(cuts.searchsorted(thresholds), return_index=True)
    score_counts = {"threshold": thresholds, "rows": rows, "positives": positives}
    arrays = {
        name: pa.ListArray.from_arrays(np.append(starts, len(rows)), values)
        for name, values in score_counts.items()
    }
    return pa.record_batch(
        {"variant": np.full(len(slices), variant), "slice": slices, **arrays}
    )


def packed_average_precision(packed: DataFrame, cuts: Sequence[float]) -> DataFrame:
    """Return `n_rows`, `n_positive` and `auc_pr` per `variant` from the output of `pack_score_counts`."""
    score_counts = (
        packed.repartition(
            get_shuffle_partitions(packed.sparkSession), "variant", "slice"
        )
        .groupBy("variant", "slice")
        .applyInArrow(_compact_score_counts, _SCORE_COUNTS_SCHEMA)
    )
    curves = build_curve_from_counts(materialize(score_counts), ["variant"], cuts)
    count_aggregates = (
        F.sum("rows").alias("n_rows"),
        F.sum("positives").alias("n_positive"),
    )
    return curves.groupBy("variant").agg(
        *count_aggregates, average_precision().alias("auc_pr")
    )


def _compact_score_counts(packed: pa.Table) -> pa.Table:
    """Merge a slice's counts, rounding each score down to the nearest score that has a positive.

    Scores below all of the slice's positives map to its minimum score. The precision at each positive is unchanged.
    """
    scores, rows, positives = (
        column.combine_chunks().flatten().to_numpy() for column in packed.columns[2:]
    )
    thresholds = np.unique(np.append(scores[positives > 0], scores.min()))
    threshold_indices = thresholds.searchsorted(scores, side="right") - 1
    return pa.table(
        {
            "variant": np.full(len(thresholds), packed["variant"][0].as_py()),
            "threshold": thresholds,
            "rows": np.bincount(threshold_indices, rows).astype(np.int64),
            "positives": np.bincount(threshold_indices, positives).astype(np.int64),
        }
    )
