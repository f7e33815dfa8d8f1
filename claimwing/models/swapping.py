"""Permutation scoring: score each row once per feature, with that feature's value taken from a donor row.

A permuted variant follows the original row's path until the first split on that feature where the donor takes the
other branch. It only needs a separate traversal from that point, and in most trees most variants never diverge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from claimwing.models.walking import TreeTraversals


def build_traversal_arrays(
    conditions: np.ndarray, left: np.ndarray, right: np.ndarray, values: np.ndarray
) -> tuple:
    """Return a tree's depth and its per-node split conditions, children and values, for `TreeTraversals.of`.

    Each node has two slots, for its left and right child. A leaf points to itself. Condition indices are 1-based.
    """
    depth, level = 0, np.zeros(1, np.intp)
    while len(splits := level[left[level] >= 0]):
        depth = depth + 1
        level = np.append(left[splits], right[splits])
    children = np.where(left < 0, np.arange(len(left)), [left, right]).T.ravel()
    return (
        depth,
        np.where(left < 0, 0, conditions + 1).repeat(2),
        2 * children,
        values.repeat(2),
    )


def sum_permuted_leaf_values(
    walks: TreeTraversals,
    original: pa.Array,
    donor: pa.Array,
    variant_by_input: np.ndarray,
    n_variants: int,
) -> np.ndarray:
    """Sum the leaf values over all trees for each permuted variant of a batch, returning a [variant, row] array.

    `variant_by_input` maps each model input to the variant that takes it from the donor. Variant 0 is unpermuted.
    """
    n_rows = len(original)
    rows = np.arange(len(original))
    decisions = np.zeros((len(walks.positions) + 1, n_rows), np.uint8)
    for bit, inputs in ((1, original), (2, donor)):
        decisions[1:] += bit * np.unpackbits(
            walks.sides(inputs)[:, 1].view(np.uint8), axis=1, count=n_rows
        )
    variant_by_condition = np.append(
        0, variant_by_input[walks.used[walks.positions]]
    ).astype(np.min_scalar_type(n_variants))
    totals, tree_predictions = np.zeros((2, n_variants, n_rows))
    for depth, conditions, children, values in walks.trees:
        offsets = conditions * n_rows
        variants = variant_by_condition.take(conditions)
        slots = np.zeros(n_rows, np.intp)
        overrides = []
        for remaining_depth in reversed(range(depth)):
            decision = decisions.take(
                offsets.take(slots, mode="wrap") + rows, mode="wrap"
            )
            slots += decision & 1
            diverged_rows = np.flatnonzero(decision - 1 < 2)
            sibling_slots = slots.take(diverged_rows) ^ 1
            variant = variants.take(sibling_slots)
            variant_slots = children.take(sibling_slots)
            for _ in range(remaining_depth):
                decision = decisions.take(
                    offsets.take(variant_slots, mode="wrap") + diverged_rows,
                    mode="wrap",
                )
                variant_slots += (
                    decision
                    & (
                        (variants.take(variant_slots, mode="wrap") == variant).view(
                            np.uint8
                        )
                        + 1
                    )
                    > 0
                )
                variant_slots = children.take(variant_slots, mode="wrap")
            overrides.append(
                (
                    variant.astype(np.intp) * n_rows + diverged_rows,
                    values.take(variant_slots),
                )
            )
            slots = children.take(slots, mode="wrap")
        tree_predictions[:] = values.take(slots)
        # The divergence closest to the root determines a variant's leaf, so apply those overrides last.
        for flat_indices, leaf_values in reversed(overrides):
            tree_predictions.put(flat_indices, leaf_values)
        totals += tree_predictions
    return totals
