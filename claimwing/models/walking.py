"""Batched tree traversal that evaluates one tree at a time, so the current tree stays in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.models.row_sets import predict_leaf_values, lay_out, build_split_bitsets

USED_INPUTS_COLUMN = "_used_inputs"


class TreeTraversals(NamedTuple):
    """The feature indices an ensemble uses, its distinct split conditions and the layout of each tree.

    A split condition checks whether the feature at a given position in `used` exceeds a threshold.
    """

    used: np.ndarray
    positions: np.ndarray
    thresholds: np.ndarray
    trees: list[tuple]

    @classmethod
    def of(
        cls, nodes: pd.DataFrame, layout_fn: Callable[..., tuple] = lay_out
    ) -> TreeTraversals:
        """Build traversals from an ensemble's `nodes`. `leaf_values` and `score` require the layout from `lay_out`."""
        used_indices = np.unique(nodes.input.clip(lower=0))
        is_split = (nodes.left >= 0).to_numpy()
        split_groups = nodes[is_split].groupby(["input", "threshold"])
        split_ids = np.zeros(len(nodes), np.intp)
        split_ids[is_split], distinct_splits = (
            split_groups.ngroup(),
            split_groups.size().reset_index(),
        )
        node_arrays = (
            split_ids,
            nodes.left.to_numpy(),
            nodes.right.to_numpy(),
            nodes.value.to_numpy(),
        )
        trees = zip(
            *(
                np.split(array, np.flatnonzero(nodes.node == 0)[1:])
                for array in node_arrays
            ),
            strict=True,
        )
        positions = used_indices.searchsorted(distinct_splits.input)
        thresholds = distinct_splits.threshold.to_numpy()
        return cls(
            used_indices, positions, thresholds, [layout_fn(*tree) for tree in trees]
        )

    def with_used(self, encoded_df: DataFrame) -> DataFrame:
        """Add `USED_INPUTS_COLUMN`, an array of the features in `inputs` that the trees use."""
        sliced_df = VectorSlicer(
            inputCol="inputs", outputCol=USED_INPUTS_COLUMN, indices=self.used.tolist()
        ).transform(encoded_df)
        return sliced_df.withColumn(
            USED_INPUTS_COLUMN, vector_to_array(USED_INPUTS_COLUMN)
        )

    def sides(self, batch: pa.Array) -> np.ndarray:
        """Evaluate all split conditions on a batch of `USED_INPUTS_COLUMN`, packed by `build_split_bitsets`."""
        columns = (
            batch.flatten().to_numpy().reshape(len(batch), len(self.used)).T.copy()
        )
        splits = zip(self.positions, self.thresholds, strict=True)
        return build_split_bitsets(
            (columns[position] > threshold for position, threshold in splits),
            len(batch),
        )

    def leaf_values(self, batch: pa.Array) -> Iterator[np.ndarray]:
        """Yield each tree's per-row leaf values for a batch of `USED_INPUTS_COLUMN`."""
        split_bitsets = self.sides(batch)
        return (
            predict_leaf_values(tree, split_bitsets, len(batch)) for tree in self.trees
        )

    def score(
        self, encoded_df: DataFrame, to_probability: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Add `p_delay`, computed from the sum of each row's leaf values."""
        broadcast_traversals = encoded_df.sparkSession.sparkContext.broadcast(
            tuple(self)
        )

        @F.arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            return pa.array(
                to_probability(
                    sum(TreeTraversals(*broadcast_traversals.value).leaf_values(batch))
                )
            )

        return self.with_used(encoded_df).select(
            *encoded_df.columns,
            predict_probability(USED_INPUTS_COLUMN).alias("p_delay"),
        )
