"""Compute connected components for graphs of any size and skew.

Each task first reduces a bounded partition of the edges to star graphs. Large-star and small-star steps (Kiveris et
al., "Connected components in MapReduce and beyond", 2014) then merge stars across partitions until they are disjoint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.operators.lookup import Lookup
from claimwing.session import materialize

EDGES_PER_TASK = 500_000

_EDGES_SCHEMA = "doc_id bigint, hub bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce (`doc_id`, `hub`) edges to one row per id, with the smallest id in its component as `hub`.

    The smallest id of a component has no row of its own.
    """
    while True:
        edges = materialize(edges.select("doc_id", "hub"))
        n_partitions = max(1, math.ceil(edges.count() / links_per_task))
        stars = materialize(
            edges.repartition(n_partitions).mapInArrow(
                _find_local_components, _EDGES_SCHEMA
            )
        )
        if _are_disjoint(stars):
            return stars
        edges = _small_star(materialize(_large_star(stars)))


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (partition_batches := list(batches)):
        return
    edges = pa.Table.from_batches(partition_batches)
    ids, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    roots = np.arange(len(ids))
    while ((root_pairs := np.sort(roots[endpoints], axis=0))[0] != root_pairs[1]).any():
        np.minimum.at(roots, root_pairs[1], root_pairs[0])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = ids[roots] != ids
    yield pa.record_batch({"doc_id": ids[is_leaf], "hub": ids[roots[is_leaf]]})


def _are_disjoint(stars: DataFrame) -> bool:
    """Return True if no leaf appears in another edge, either as a leaf or as a hub."""
    endpoints = stars.select(
        F.posexplode(F.array("hub", "doc_id")).alias("is_leaf", "id")
    )
    nodes = endpoints.groupBy("id").agg(
        ((F.max("is_leaf") == 1) & (F.count("*") > 1)).alias("is_shared_leaf")
    )
    return nodes.filter("is_shared_leaf").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's hub (its smaller endpoint) with that hub's smallest neighbour, if it has a smaller one."""
    min_hubs = _build_min_hub_lookup(edges).renamed("hub", "lowest")
    joined = min_hubs.attach(edges, ["hub"], spread_by="doc_id")
    return joined.select("doc_id", F.coalesce("lowest", "hub").alias("hub")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each id and its other hubs to its smallest hub."""
    joined = _build_min_hub_lookup(edges).attach(edges, ["doc_id"], spread_by="hub")
    leaf = F.when(F.col("hub") == F.col("lowest"), F.col("doc_id")).otherwise(
        F.col("hub")
    )
    return joined.select(leaf.alias("doc_id"), F.col("lowest").alias("hub")).distinct()


def _build_min_hub_lookup(edges: DataFrame) -> Lookup:
    return Lookup.measure(
        materialize(edges.groupBy("doc_id").agg(F.min("hub").alias("lowest")))
    )
