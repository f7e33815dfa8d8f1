"""Isotonic calibration: the non-decreasing step function from scores to outcomes that minimises squared error.

The fit uses the pool adjacent violators algorithm (PAVA), whose result does not depend on the order of pooling. Each
slice of the score range is therefore pooled independently, then adjacent slices are merged until one remains. Step
rates are distinct fractions, so n rows produce at most about n^(2/3) steps, and typically n^(1/3).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.evaluation.curves import count_by_score
from claimwing.operators.ordered import (
    SLICE_COLUMN,
    estimate_range_boundaries,
    with_slice,
)

_SLICES_PER_MERGE = 64

# Vectorised pooling passes continue while each leaves less than this fraction of the steps.
_SWEEP_SHRINK_THRESHOLD = 0.9

_STEPS_SCHEMA = f"model string, {SLICE_COLUMN} int, step_no int, p_from double, p_to double, n_rows bigint, n_positive bigint"


def fit_isotonic_calibration(scores: DataFrame) -> DataFrame:
    """Return each model's isotonic steps, numbered by ascending score, with their score range, counts and rate."""
    boundaries = estimate_range_boundaries(scores, "p_delay")
    steps = with_slice(
        count_by_score(scores, ["model"]), "threshold", boundaries
    ).select(
        "model",
        SLICE_COLUMN,
        F.col("threshold").alias("p_from"),
        F.col("threshold").alias("p_to"),
        F.col("rows").alias("n_rows"),
        F.col("positives").alias("n_positive"),
    )
    steps = _pool_slices(steps)
    last_slice = max(len(boundaries), 1)
    while last_slice > 0:
        steps = _pool_slices(
            steps.withColumn(
                SLICE_COLUMN,
                F.floor(F.col(SLICE_COLUMN) / _SLICES_PER_MERGE).cast("int"),
            )
        )
        last_slice //= _SLICES_PER_MERGE
    return steps.drop(SLICE_COLUMN).withColumn(
        "calibrated_p", F.col("n_positive") / F.col("n_rows")
    )


def _pool_slices(steps: DataFrame) -> DataFrame:
    return steps.groupBy("model", SLICE_COLUMN).applyInPandas(
        _pool_adjacent_violators, _STEPS_SCHEMA
    )


def _pool_adjacent_violators(steps: pd.DataFrame) -> pd.DataFrame:
    steps = steps.sort_values("p_from")
    first_indices = np.arange(len(steps))
    rows = steps.n_rows.to_numpy()
    positives = steps.n_positive.to_numpy()
    while len(
        starts := np.flatnonzero(np.diff(positives / rows, prepend=-1) > 0)
    ) < _SWEEP_SHRINK_THRESHOLD * len(first_indices):
        first_indices = first_indices[starts]
        rows = np.add.reduceat(rows, starts)
        positives = np.add.reduceat(positives, starts)
    first_indices, rows, positives = _pool_in_one_pass(first_indices, rows, positives)
    return steps.iloc[first_indices].assign(
        step_no=np.arange(1, len(first_indices) + 1),
        p_to=np.maximum.reduceat(steps.p_to.to_numpy(), first_indices),
        n_rows=rows,
        n_positive=positives,
    )


def _pool_in_one_pass(
    first_indices: np.ndarray, rows: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    stack = []
    for start, n_rows, n_positive in zip(
        first_indices.tolist(), rows.tolist(), positives.tolist(), strict=True
    ):
        while stack and stack[-1][2] * n_rows >= n_positive * stack[-1][1]:
            start, previous_rows, previous_positives = stack.pop()
            n_rows = n_rows + previous_rows
            n_positive = n_positive + previous_positives
        stack.append((start, n_rows, n_positive))
    return np.array(stack).T
