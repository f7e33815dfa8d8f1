"""Tree traversal using bitsets with one bit per row, so a split routes 64 rows in a single operation.

A row's path is encoded as one bit per level, set where the row takes the right branch.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

# Trees up to this depth use a lookup table with a value for every possible path. Deeper trees use binary search.
_MAX_LISTED_DEPTH = 12

# Maximum number of words for which one level's bitsets still fit in a core's cache.
_CACHED_WORDS = 2**16

# The levels leading to a set of nodes. Each holds its nodes' parent indices in the previous level and branch indices.
TreePath = Sequence[tuple[np.ndarray, np.ndarray]]


def build_split_bitsets(split_masks: Iterable[np.ndarray], n_rows: int) -> np.ndarray:
    """Pack each split's boolean mask (true for rows that go right) into bitsets indexed by [split, branch, word]."""
    packed = [np.packbits(goes_right) for goes_right in split_masks]
    n_bytes = (n_rows + 7) // 8
    right = np.pad(
        np.array(packed, np.uint8).reshape(len(packed), n_bytes),
        ((0, 0), (0, -n_bytes % 8)),
    )
    return np.stack([~right, right], axis=1).view(np.uint64)


def lay_out(
    tests: np.ndarray, left: np.ndarray, right: np.ndarray, values: np.ndarray
) -> tuple:
    """Return a tree's level-by-level layout, its leaf paths in ascending order, and its leaf values.

    Each level lists all right children, then the non-leaf left children. A node is identified by its parent's index in
    the previous level and the branch that leads to it. `left` is -1 for leaves.
    """
    levels = []
    paths = np.zeros(len(left), np.intp)
    level = np.zeros(1, np.intp)
    while len(parent_indices := np.flatnonzero(left[level] >= 0)):
        splits, paths = level[parent_indices], 2 * paths
        paths[left[splits]], paths[right[splits]] = paths[splits], paths[splits] + 1
        left_is_internal = left[left[splits]] >= 0
        branches = np.append(2 * tests[splits] + 1, 2 * tests[splits[left_is_internal]])
        levels.append(
            (
                np.append(parent_indices, parent_indices[left_is_internal]),
                branches,
                len(splits),
            )
        )
        level = np.append(right[splits], left[splits[left_is_internal]])
    leaves = np.flatnonzero(left < 0)
    leaves = leaves[paths[leaves].argsort()]
    leaf_paths = paths[leaves].astype(np.min_scalar_type(2 ** len(levels) - 1))
    if len(levels) <= _MAX_LISTED_DEPTH:
        leaves = leaves[
            leaf_paths.searchsorted(np.arange(2 ** len(levels)), side="right") - 1
        ]
    return levels, leaf_paths, values[leaves]


def predict_leaf_values(
    tree: tuple, split_bitsets: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return each row's leaf value, given a tree in the format returned by `lay_out`."""
    (levels, leaf_paths, values), (n_conditions, _, n_words) = tree, split_bitsets.shape
    split_bitsets = split_bitsets.reshape(2 * n_conditions, n_words)
    node_bitsets = ~np.zeros((1, n_words), np.uint64)
    paths = np.zeros(n_rows, leaf_paths.dtype)
    for parent_indices, branches, n_splits in levels:
        node_bitsets = node_bitsets.take(parent_indices, axis=0)
        node_bitsets &= split_bitsets.take(branches, axis=0)
        paths += paths
        paths += np.unpackbits(
            np.bitwise_or.reduce(node_bitsets[:n_splits]).view(np.uint8), count=n_rows
        )
    return values.take(
        paths if len(values) == 2 ** len(levels) else leaf_paths.searchsorted(paths)
    )


def chunk_bitsets(split_bitsets: np.ndarray, n_nodes: int) -> list[np.ndarray]:
    """Slice bitsets into [split and branch, word] chunks sized so that a level of up to `n_nodes` fits in cache."""
    (n_conditions, _, n_words), step = split_bitsets.shape, max(
        _CACHED_WORDS // n_nodes, 1
    )
    split_bitsets = split_bitsets.reshape(2 * n_conditions, n_words)
    return [
        np.ascontiguousarray(split_bitsets[:, start : start + step])
        for start in range(0, n_words, step)
    ]


def assign_rows_to_nodes(
    path: TreePath, chunks: Sequence[np.ndarray], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the rows that reach the last level of `path`, and each row's node index within that level."""
    reached, *bit_planes = np.hstack(
        [_compute_node_bitsets(path, chunk) for chunk in chunks]
    ).view(np.uint8)
    node_indices = np.zeros(n_rows, np.min_scalar_type(2 ** len(bit_planes) - 1))
    for bit_plane in bit_planes:
        node_indices += node_indices
        node_indices += np.unpackbits(bit_plane, count=n_rows)
    return np.unpackbits(reached, count=n_rows).view(bool), node_indices


def _compute_node_bitsets(path: TreePath, split_bitsets: np.ndarray) -> np.ndarray:
    """Return the bitset of rows reaching the last level, then one per node index bit, most significant first."""
    node_bitsets = ~np.zeros((1, split_bitsets.shape[1]), np.uint64)
    bit_planes = []
    for parent_indices, branches in path:
        node_bitsets = node_bitsets.take(parent_indices, axis=0)
        node_bitsets &= split_bitsets.take(branches, axis=0)
    for bit in reversed(range((len(node_bitsets) - 1).bit_length())):
        node_bitsets, upper = node_bitsets[: 2**bit], node_bitsets[2**bit :]
        bit_planes.append(np.bitwise_or.reduce(upper))
        node_bitsets[: len(upper)] |= upper
    return np.array([node_bitsets[0], *bit_planes])
