"""Best-fit decreasing bin packing (Ding et al., "Fewer truncations improve language modeling", 2024).

Chunks are processed longest first, and each is assigned to the open window with the least remaining capacity that
fits it. A segment tree over the remaining capacities finds that window in logarithmic time.

Chunks are hash-partitioned into pools with a bounded token count, which are packed independently. Every pool has the
same length distribution, so this wastes less than one window per pool. Pool assignment depends only on the chunks,
so the output is deterministic regardless of input partitioning or task retries.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from claimwing.errors import InvalidInputError
from claimwing.llm.packing.pieces import TOKEN_ID_DTYPE, CONTEXT_LENGTH
from claimwing.llm.rows import make_unique_column_name
from claimwing.session import materialize

POOL_TOKENS = 1 << 22

SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>, "
    "input_ids array<int>"
)

_PLACEMENT_COLUMNS = ("sequence_id", "offset")

# Per-chunk overhead beyond its token ids, measured in tokens. Bounds the size of a pool of very short chunks.
_CHUNK_OVERHEAD = 32

# A sequence id stores its index within the pool in this many low bits, and the pool id in the high bits.
_SEQUENCE_BITS = 32


class WindowCapacityTree:
    """A segment tree of windows keyed by remaining capacity. Each node stores the maximum capacity in its subtree."""

    def __init__(self, context_length: int) -> None:
        self._n_leaves = 1 << (context_length - 1).bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def add(self, window_id: int, capacity: int) -> None:
        """Add a window with the given remaining `capacity`. Full windows are ignored."""
        if capacity:
            self._windows[capacity].append(window_id)
            self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the window with the least capacity that fits `length`. Return its id and capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        capacity = node - self._n_leaves
        window_id = self._windows[capacity].pop()
        if not self._windows[capacity]:
            self._set_leaf(capacity, 0)
        return window_id, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._n_leaves + capacity
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit(lengths: Iterable[int], context_length: int) -> list[tuple[int, int]]:
    """Pack `lengths` by best fit in input order, and return a (window id, offset) pair for each."""
    open_windows = WindowCapacityTree(context_length)
    n_windows = 0
    placements = []
    for length in lengths:
        window_id, capacity = open_windows.take_tightest(length) or (
            n_windows,
            context_length,
        )
        n_windows = max(n_windows, window_id + 1)
        placements.append((window_id, context_length - capacity))
        open_windows.add(window_id, capacity - length)
    return placements


def assign_chunks_to_sequences(
    chunks: DataFrame,
    context_length: int = CONTEXT_LENGTH,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Add `sequence_id` and the `offset` within that sequence to chunks with `doc_id`, `start` and `length` columns.

    Chunks are contiguous from offset 0. Ties in length are broken by id and start, duplicate chunks are all assigned,
    and empty input returns an empty DataFrame. Raises `InvalidInputError` if a length is null or outside 1 to
    `context_length`.
    """
    chunks = chunks.drop(*_PLACEMENT_COLUMNS)
    input_columns = chunks.columns

    def assign_placements(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        return _assign_pool_placements(
            pool.select(input_columns), key[0].as_py(), context_length
        )

    schema = StructType(
        [
            *chunks.schema.toNullable(),
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return _group_into_pools(chunks, context_length, pool_tokens).applyInArrow(
        assign_placements, schema
    )


def pack_sequences(
    chunks: DataFrame,
    pad_id: int,
    context_length: int = CONTEXT_LENGTH,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack chunks as in `assign_chunks_to_sequences`, and concatenate their `ids` into `SEQUENCES_SCHEMA` rows.

    `input_ids` is padded to `context_length`, unless `n_tokens` is a power of two and so already a regular shape. The
    other arrays describe the chunks in order and can be used to build attention masks. Token ids are shuffled once.
    """
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCES_SCHEMA))

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        chunks_by_sequence = defaultdict(list)
        for chunk in _assign_pool_placements(
            pool, key[0].as_py(), context_length
        ).to_pylist():
            chunks_by_sequence[chunk["sequence_id"]].append(chunk)
        return pa.Table.from_pylist(
            [
                _build_sequence(group, pad_id, context_length)
                for group in chunks_by_sequence.values()
            ],
            schema,
        )

    projected = chunks.select("doc_id", "start", "length", "ids")
    return _group_into_pools(projected, context_length, pool_tokens).applyInArrow(
        pack_pool, SEQUENCES_SCHEMA
    )


def _group_into_pools(
    chunks: DataFrame, context_length: int, pool_tokens: int
) -> GroupedData:
    chunks = materialize(chunks)
    length = F.col("length")
    n_invalid = F.count("*") - F.count_if(length.between(1, context_length))
    total_size, n_invalid = chunks.agg(
        F.sum(length + _CHUNK_OVERHEAD), n_invalid
    ).first()
    if n_invalid:
        raise InvalidInputError(
            f"{n_invalid:,} pieces do not have a length from 1 to {context_length:,}."
        )
    pool_col = make_unique_column_name(chunks, "pool")
    n_pools = math.ceil((total_size or 1) / pool_tokens)
    return chunks.withColumn(
        pool_col, F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_pools))
    ).groupBy(pool_col)


def _assign_pool_placements(
    pool: pa.Table, pool_id: int, context_length: int
) -> pa.Table:
    pool = pool.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    window_ids, offsets = np.array(
        best_fit(pool["length"].to_pylist(), context_length), np.int64
    ).T
    pool = pool.append_column(
        "sequence_id", pa.array(window_ids + (pool_id << _SEQUENCE_BITS))
    )
    return pool.append_column("offset", pa.array(offsets))


def _build_sequence(chunks: list[dict], pad_id: int, context_length: int) -> dict:
    token_ids = np.frombuffer(
        b"".join(chunk["ids"] for chunk in chunks), TOKEN_ID_DTYPE
    )
    padded = np.full(
        len(token_ids) if len(token_ids).bit_count() == 1 else context_length,
        pad_id,
        np.int32,
    )
    padded[: len(token_ids)] = token_ids
    chunk_metadata = {
        f"{name}s": [chunk[name] for chunk in chunks]
        for name in ("doc_id", "start", "length")
    }
    return {
        "sequence_id": chunks[0]["sequence_id"],
        "n_tokens": len(token_ids),
        **chunk_metadata,
        "input_ids": padded,
    }
