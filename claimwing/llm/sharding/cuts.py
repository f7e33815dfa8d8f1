"""Partition an ordered sequence of indivisible groups into shards, minimizing the size of the largest shard.

The minimum feasible capacity is found by binary search, checking each candidate by filling shards greedily. That
check only reads group boundaries next to its split points, so the full set is never collected to the driver. The
search starts from a few evenly spaced boundaries and assumes it can split anywhere between them, which can only
underestimate the capacity. Wherever the solution relies on that assumption, finer boundaries are fetched and the
search is repeated. A solution that uses only known boundaries is both feasible and a lower bound, so it is optimal.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of subranges a range of groups is split into at each refinement step.
EDGES_PER_RANGE = 256


@dataclass(frozen=True)
class ShardPlan:
    """The size of the largest shard, and the offset at which each shard starts."""

    capacity: int
    starts: tuple[int, ...]


class _BoundaryCache:
    """Known group offsets by rank. Unresolved rank ranges that contain a split point are recorded in `wanted`."""

    def __init__(self, offsets: dict[int, int]) -> None:
        self._ranks, self._offsets = zip(*sorted(offsets.items()), strict=True)
        self.total = self._offsets[-1]
        self.wanted: set[tuple[int, int]] = set()

    def around(self, position: int) -> tuple[int, int]:
        """Return the floor and ceiling boundaries of `position`, or `position` for both if they are not cached."""
        position = min(max(position, 0), self.total)
        floor_index = bisect_right(self._offsets, position) - 1
        if self._offsets[floor_index] < position:
            start_rank, end_rank = self._ranks[floor_index : floor_index + 2]
            if end_rank == start_rank + 1:
                return self._offsets[floor_index : floor_index + 2]
            self.wanted.add((start_rank, end_rank))
        return position, position


def plan_shards(
    groups: DataFrame,
    n_groups: int,
    total_size: int,
    n_shards: int,
    zoom: int = EDGES_PER_RANGE,
) -> ShardPlan:
    """Compute shard boundaries from each group's zero-based `rank` and `offset` (the sum of the preceding sizes).

    Group sizes must be positive. Each refinement step runs one filter that collects at most 9 * `zoom` boundaries
    per shard, regardless of table size.
    """
    offsets = {0: 0, n_groups: total_size}
    while True:
        capacity = _find_min_capacity(_BoundaryCache(offsets), n_shards)
        boundaries = _BoundaryCache(offsets)
        starts = _find_balanced_starts(boundaries, capacity, n_shards)
        if not boundaries.wanted:
            return ShardPlan(capacity, tuple(starts))
        offsets |= _refine_boundaries(groups, boundaries.wanted, zoom)


def _find_min_capacity(boundaries: _BoundaryCache, n_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        return _find_earliest_starts(boundaries, capacity, n_shards)[0] == 0

    return bisect_left(range(boundaries.total + 1), True, key=is_feasible)


def _find_earliest_starts(
    boundaries: _BoundaryCache, capacity: int, n_shards: int
) -> list[int]:
    """Return each shard's earliest start offset allowed by `capacity`, filling greedily from last to first."""
    starts = [boundaries.total]
    for _ in range(n_shards):
        starts.append(boundaries.around(starts[-1] - capacity)[1])
    return starts[:0:-1]


def _find_balanced_starts(
    boundaries: _BoundaryCache, capacity: int, n_shards: int
) -> list[int]:
    """Return the feasible start offsets closest to an even split, spreading unused capacity across shards."""
    starts = [0]
    for shard, earliest_start in enumerate(
        _find_earliest_starts(boundaries, capacity, n_shards)[1:]
    ):
        start = starts[-1]
        target = start + min(
            capacity, -((start - boundaries.total) // (n_shards - shard))
        )
        lower, upper = boundaries.around(target)
        prefer_upper = lower == start or upper - target < target - lower
        starts.append(
            max(
                earliest_start,
                upper if prefer_upper and upper <= start + capacity else lower,
            )
        )
    return starts


def _refine_boundaries(
    groups: DataFrame, rank_ranges: set[tuple[int, int]], zoom: int
) -> dict[int, int]:
    """Collect `zoom` evenly spaced boundaries from each range and its two neighbours, as the split may move there."""
    blocks_by_stride: dict[int, set[int]] = {}
    for start_rank, end_rank in rank_ranges:
        stride = 1
        while stride * zoom < end_rank - start_rank:
            stride *= zoom
        block = start_rank // (stride * zoom)
        blocks_by_stride.setdefault(stride, set()).update((block - 1, block, block + 1))
    rank, predicate = F.col("rank"), F.lit(False)
    for stride, blocks in blocks_by_stride.items():
        predicate |= (rank % stride == 0) & F.floor(rank / (stride * zoom)).isin(blocks)
    return dict(groups.filter(predicate).select("rank", "offset").collect())
