"""Level-wise decision tree construction from histograms of the binned training data.

Each histogram bin holds four sums: the negative and positive row counts, and the target sum of each class. All four
are integers, so aggregation is exact and the tree does not depend on how the rows are partitioned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from claimwing.models.bins import Bins

# Gains below this are floating-point noise from comparing two equal means.
_MIN_GAIN = 1e-24


class NodeRouting(NamedTuple):
    """Per-node routing: rows with a `column` bin code in [`low`, `low + width`) go to `left + 1`, others to `left`.

    Nodes are numbered in level order. A leaf has zero width, and its `left` points to itself.
    """

    column: np.ndarray
    low: np.ndarray
    width: np.ndarray
    left: np.ndarray
    depth: int

    def place(self, codes: np.ndarray) -> np.ndarray:
        """Return each row's leaf index. For small trees, comparing bytes at every split is faster than traversal."""
        n_rows = codes.shape[1]
        if len(self.left) <= 256:
            nodes = np.zeros(n_rows, np.uint8)
            for node in np.flatnonzero(self.width).tolist():
                goes_right = (
                    codes[self.column[node]] - self.low[node] < self.width[node]
                )
                nodes += (nodes == node).view(np.uint8) * (
                    goes_right.view(np.uint8) + int(self.left[node] - node)
                )
            return nodes
        nodes = np.zeros(n_rows, np.intp)
        rows = np.arange(n_rows)
        offsets = self.column * n_rows
        for _ in range(self.depth):
            goes_right = codes.take(offsets.take(nodes) + rows) - self.low.take(
                nodes
            ) < self.width.take(nodes)
            nodes = self.left.take(nodes) + goes_right
        return nodes


class SplitRule(NamedTuple):
    """Split criterion that minimises weighted target variance. Histograms store targets in multiples of 1 / `unit`."""

    n_thresholds: np.ndarray
    class_weights: tuple[float, float]
    min_leaf_rows: int
    unit: int = 1

    def weight_and_mean(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total weight and the weighted mean target for each column of `sums`."""
        neg_weight, pos_weight = self.class_weights
        weight = neg_weight * sums[0] + pos_weight * sums[1]
        return weight, (neg_weight * sums[2] + pos_weight * sums[3]) / (
            np.where(weight, weight, 1) * self.unit
        )

    def best_splits(
        self,
        histogram: np.ndarray,
        offsets: np.ndarray,
        features: np.ndarray,
        totals: np.ndarray,
    ) -> tuple:
        """Find each node's best split with positive gain, breaking ties by first feature, then lowest threshold.

        `features` holds each node's candidate features, and `offsets` the positions of their `low` codes in
        `histogram`. Returns the split nodes, features, widths, gains and right-child sums.
        """
        n_candidates = self.n_thresholds[features.ravel()].astype(np.intp)
        pair_idx = np.repeat(np.arange(features.size), n_candidates)
        node = pair_idx // features.shape[1]
        start = offsets.take(pair_idx)
        width = n_candidates.cumsum().take(pair_idx) - np.arange(len(pair_idx))
        prefix_sums = np.pad(histogram.cumsum(axis=1, dtype=np.int64), ((0, 0), (1, 0)))
        right = prefix_sums.take(start + width, axis=1) - prefix_sums.take(
            start, axis=1
        )
        left = totals.take(node, axis=1) - right
        (left_weight, left_mean), (right_weight, right_mean) = map(
            self.weight_and_mean, (left, right)
        )
        gain = (
            left_weight
            * right_weight
            * ((left_mean - right_mean) / (left_weight + right_weight)) ** 2
        )
        gain[
            np.minimum(left[0] + left[1], right[0] + right[1]) < self.min_leaf_rows
        ] = 0
        max_gain = np.full(len(features), _MIN_GAIN)
        np.maximum.at(max_gain, node, gain)
        tied = np.flatnonzero(gain == max_gain.take(node))
        best = tied[np.unique(node[tied], return_index=True)[1]]
        return (
            node[best],
            features.take(pair_idx[best]),
            width[best],
            gain[best],
            right[:, best],
        )


class GrowingTree:
    """A tree under construction. Nodes from `first_open` onward form the deepest level and may still be split."""

    def __init__(self, bins: Bins) -> None:
        self.bins = bins
        self.depth = 0
        self.first_open = 0
        self.input, self.width, self.left = np.zeros((3, 1), np.intp)
        self.gain = np.zeros(1)
        self.sums = np.zeros((4, 1), np.int64)

    @property
    def n_open(self) -> int:
        """The number of nodes in the deepest level."""
        return len(self.left) - self.first_open

    def routes(self) -> NodeRouting:
        """Return the routing arrays that tasks need to assign rows to leaves."""
        low = self.bins.low[self.input]
        return NodeRouting(
            self.bins.column[self.input],
            low,
            self.width.astype(low.dtype),
            self.left,
            self.depth,
        )

    def add_level(self, totals: np.ndarray, splits: tuple) -> None:
        """Record the sums of the deepest level, and add child nodes for the splits returned by `best_splits`."""
        nodes, features, widths, gains, right = splits
        self.sums[:, self.first_open :] = totals
        parents = self.first_open + nodes
        children = len(self.left) + np.arange(2 * len(nodes))
        self.first_open, self.depth = len(self.left), self.depth + 1
        self.sums = np.hstack(
            [
                self.sums,
                np.stack([totals[:, nodes] - right, right], axis=2).reshape(4, -1),
            ]
        )
        self.left = np.append(self.left, children)
        self.input, self.width, self.gain = (
            np.pad(x, (0, len(children))) for x in (self.input, self.width, self.gain)
        )
        self.input[parents], self.width[parents], self.gain[parents] = (
            features,
            widths,
            gains,
        )
        self.left[parents] = children[::2]

    def table(self, **extra_columns: np.ndarray) -> pd.DataFrame:
        """Return the nodes in pre-order with their splits, row counts and any `extra_columns`."""
        order, stack = [], [0]
        while stack:
            order.append(node := stack.pop())
            stack += [self.left[node] + 1, self.left[node]] if self.width[node] else []
        ids = np.zeros(len(self.left) + 1, int)
        ids[order] = np.arange(len(order))
        features = self.input[order]
        widths = self.width[order]
        left = self.left[order]
        splits = {
            "leftChild": ids[left],
            "rightChild": ids[left + 1],
            "input": features,
            "gain": self.gain[order],
        }
        return pd.DataFrame(
            {
                "id": ids[order],
                "rawCount": self.sums[:2, order].sum(axis=0),
                "threshold": [
                    self.bins.thresholds[i][-k] if k else 0.0
                    for i, k in zip(features, widths, strict=True)
                ],
                **{
                    name: np.where(widths, values, -1)
                    for name, values in splits.items()
                },
                **{
                    name: values[order].tolist()
                    for name, values in extra_columns.items()
                },
            }
        )


def tried_inputs(
    n_inputs: int, n_tried: int, n_nodes: int, seed: int, tree_no: int, depth: int
) -> np.ndarray:
    """Sample the candidate features for each node of a level, as a [node, feature] array sorted within each node."""
    sort_keys = np.random.default_rng([abs(seed), tree_no, depth + 1]).random(
        (n_nodes, n_inputs)
    )
    return np.sort(sort_keys.argsort(axis=1)[:, :n_tried], axis=1)
