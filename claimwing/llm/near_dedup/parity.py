"""Parity bitmaps: compact sketches that prune dissimilar pairs of sets with no false negatives.

Each shingle flips one bit. Shared shingles cancel out under XOR, so the Hamming distance between two bitmaps is a
lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BITS_PER_SHINGLE = 4
_MIN_BITS = 256

CANDIDATES_SCHEMA = "doc_id bigint, hub bigint, distance double"


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a parity bitmap from `hashes`. Lengths are powers of two, so bitmaps XOR-fold to any shorter length."""
    n_bits = 1 << (max(_BITS_PER_SHINGLE * len(hashes), _MIN_BITS) - 1).bit_length()
    flip_counts = np.bincount((hashes % n_bits).view(np.int64), minlength=n_bits)
    return np.packbits(flip_counts & 1).tobytes()


def find_nearest_candidates(
    block_pair: pa.Table, min_percent: int, max_candidates: int
) -> pa.Table:
    """Return the nearest `max_candidates` targets (`answers`) for each query (`asks`), as `CANDIDATES_SCHEMA` rows.

    A candidate must be in another component and pass the size and bitmap filters. Two rows that are each both a query
    and a target are paired once, under the larger id. `distance` is a lower bound on the Jaccard distance.
    """
    block_pair = block_pair.sort_by(
        [("n_shingles", "ascending"), ("doc_id", "ascending")]
    )
    ids, components, sizes, is_query, is_target = (
        block_pair[name].to_numpy()
        for name in ("doc_id", "component_id", "n_shingles", "asks", "answers")
    )
    bitmaps = _FoldedBitmaps(block_pair["bitmap"].to_pylist())
    edges = {"doc_id": [], "hub": [], "distance": []}
    for query_idx in np.flatnonzero(is_query):
        is_similar_size = 100 * np.minimum(
            sizes, sizes[query_idx]
        ) >= min_percent * np.maximum(sizes, sizes[query_idx])
        is_eligible = (
            is_target
            & (components != components[query_idx])
            & ~(is_query & (ids > ids[query_idx]))
        )
        if not len(target_indices := np.flatnonzero(is_similar_size & is_eligible)):
            continue
        n_different = bitmaps.count_differences(query_idx, target_indices)
        twice_union = sizes[query_idx] + sizes[target_indices] + n_different
        is_candidate = 200 * n_different <= (100 - min_percent) * twice_union
        candidate_ids = ids[target_indices[is_candidate]]
        distances = (2 * n_different / twice_union)[is_candidate]
        nearest = np.lexsort((candidate_ids, distances))[:max_candidates]
        edges["doc_id"] += [ids[query_idx]] * len(nearest)
        edges["hub"] += candidate_ids[nearest].tolist()
        edges["distance"] += distances[nearest].tolist()
    return pa.table(
        edges,
        pa.schema({"doc_id": pa.int64(), "hub": pa.int64(), "distance": pa.float64()}),
    )


class _FoldedBitmaps:
    """Bitmaps in ascending order of length, XOR-folded to a common length for comparison."""

    def __init__(self, bitmaps: list[bytes]) -> None:
        self._bitmaps = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
        self._by_length: dict[int, np.ndarray] = {}

    def count_differences(
        self, query_idx: int, target_indices: np.ndarray
    ) -> np.ndarray:
        """Return the Hamming distance from the query bitmap to each target. `target_indices` must be ascending."""
        length = len(self._bitmaps[min(query_idx, target_indices[0])])
        if length not in self._by_length:
            segmented = (
                bitmap.reshape(-1, length)
                for bitmap in self._bitmaps
                if len(bitmap) >= length
            )
            self._by_length[length] = np.stack(
                [np.bitwise_xor.reduce(segments) for segments in segmented]
            )
        folded = self._by_length[length]
        offset = len(self._bitmaps) - len(folded)
        return np.bitwise_count(
            folded[target_indices - offset] ^ folded[query_idx - offset]
        ).sum(axis=1, dtype=np.int64)
