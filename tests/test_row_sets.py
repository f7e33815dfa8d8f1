"""Tests for bitset-based decision tree traversal."""

from __future__ import annotations

import numpy as np
import pytest

from claimwing.models.row_sets import predict_leaf_values, lay_out, build_split_bitsets


@pytest.mark.parametrize("n_rows", [0, 1, 64, 203])
@pytest.mark.parametrize("depth", [0, 1, 8, 9, 20])
def test_leaf_values_match_row_wise_traversal_in_unbalanced_trees(depth, n_rows):
    rng = np.random.default_rng(depth)
    left_children = []
    depths = [0]
    while len(left_children) < len(depths):
        node_depth = depths[len(left_children)]
        should_split = node_depth < depth and (
            node_depth == depths[-1] or rng.random() < 0.5
        )
        left_children.append(len(depths) if should_split else -1)
        depths += [node_depth + 1] * 2 * should_split
    left_children, split_ids, values = (
        np.array(left_children),
        rng.integers(0, 30, len(left_children)),
        rng.random(len(left_children)),
    )
    split_outcomes = rng.random((30, n_rows)) < 0.3
    expected = []
    for row in split_outcomes.T:
        node = 0
        while left_children[node] >= 0:
            node = left_children[node] + row[split_ids[node]]
        expected.append(values[node])
    assert (
        predict_leaf_values(
            lay_out(split_ids, left_children, left_children + 1, values),
            build_split_bitsets(split_outcomes, n_rows),
            n_rows,
        ).tolist()
        == expected
    )
