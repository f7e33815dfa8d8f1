"""Helpers for running thousands of short jobs over the same cached blocks, where per-task overhead dominates."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterator
from typing import Any

from pyspark import RDD, SparkContext, cloudpickle

# A task allocates far fewer Python objects than this, while importing the libraries allocates far more.
_GC_FREEZE_THRESHOLD = 20_000


def make_block_aggregator(
    sc: SparkContext, block_fn: Callable[..., Any]
) -> Callable[..., RDD]:
    """Return a function that takes an RDD of blocks and options, and sums `block_fn(block, **options)` per partition.

    The code is broadcast once, so each job serializes only its options. These should be plain values and arrays.
    """

    def aggregate_partition(blocks: Iterator, options: dict[str, Any]) -> list:
        _freeze_worker_gc()
        return [sum(block_fn(block, **options) for block in blocks)]

    broadcast_fn = sc.broadcast(cloudpickle.dumps(aggregate_partition))
    return lambda rdd, **options: rdd.mapPartitions(
        lambda blocks: pickle.loads(broadcast_fn.value)(blocks, options)
    )


def _freeze_worker_gc() -> None:
    """Exclude imported libraries from post-task garbage collection, which otherwise takes longer than the task."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
