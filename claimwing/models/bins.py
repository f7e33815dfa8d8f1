"""Feature binning for tree training: encode each training row as one small integer code per feature."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Row
from pyspark.sql import functions as F

from claimwing.config import LABEL
from claimwing.models.training_set import TrainingSet
from claimwing.operators.frames import collect_bounded
from claimwing.operators.sampling import random_key
from claimwing.session import materialize

# Small chunks repartition evenly. Each task concatenates them into blocks whose working arrays fit in the CPU cache.
_ROWS_PER_PIECE = 1000
_PIECES_PER_BLOCK = 128


class Bins(NamedTuple):
    """Binning metadata for the model inputs.

    Each input has ascending `thresholds`, their count (`n_thresholds`), the index of its feature's code `column`, and
    its lowest code (`low`). `n_codes` holds the number of codes in each column.

    A numeric value's code is the number of thresholds at or above it, and a categorical value's code is its category
    index. An input therefore exceeds its k-th highest threshold if and only if its code is in [low, low + k).
    """

    thresholds: list[np.ndarray]
    n_thresholds: np.ndarray
    column: np.ndarray
    low: np.ndarray
    n_codes: list[int]

    @classmethod
    def of(cls, numeric: Sequence[np.ndarray], cardinalities: Sequence[int]) -> Bins:
        """Build bins from numeric feature thresholds and categorical cardinalities, with numeric features first."""
        thresholds = [*numeric, *[np.array([0.5])] * sum(cardinalities)]
        n_codes = [*(len(edges) + 1 for edges in numeric), *cardinalities]
        n_inputs = [*[1] * len(numeric), *cardinalities]
        low = np.concatenate([np.arange(n) for n in n_inputs]).astype(
            np.min_scalar_type(max(n_codes) - 1)
        )
        column = np.repeat(np.arange(len(n_codes)), n_inputs)
        return cls(
            thresholds,
            np.array([len(edges) for edges in thresholds], low.dtype),
            column,
            low,
            n_codes,
        )


def bin_rows(data: TrainingSet, max_bins: int, seed: int) -> tuple[Bins, RDD]:
    """Bin all training rows and return the binning metadata and an RDD of blocks.

    Each block holds random 32-bit row keys, labels, and bin codes shaped [column, row].
    """
    features = data.compact.drop("record_id", LABEL).columns
    cardinalities = [vocabulary.n_values for vocabulary in data.encoder.vocabularies]
    thresholds = _compute_thresholds(data, max_bins)
    bins = Bins.of(thresholds, cardinalities)
    row_dtype = np.dtype(
        [
            ("key", np.uint32),
            ("label", np.uint8),
            ("codes", bins.low.dtype, (len(features),)),
        ]
    )
    keyed_df = data.compact.select(
        random_key("record_id", seed, "trees").alias("key"), LABEL, *features
    )
    chunks_df = keyed_df.mapInArrow(
        partial(_encode_batches, numeric=thresholds, layout=row_dtype), "piece binary"
    )
    return bins, materialize(chunks_df.repartition(data.task_count)).rdd.mapPartitions(
        partial(_assemble_blocks, layout=row_dtype)
    )


def draws(keys: np.ndarray, seed: int, tree_no: int) -> np.ndarray:
    """Return a uniform 32-bit random value per row for one tree, independent of partitioning."""
    return keys * get_hash_multiplier(seed, tree_no)


def get_hash_multiplier(seed: int, tree_no: int) -> np.uint32:
    """Return the odd multiplier that `draws` uses to hash row keys for one tree."""
    return (
        np.random.default_rng([abs(seed), tree_no]).integers(2**32, dtype=np.uint32) | 1
    )


def _compute_thresholds(data: TrainingSet, max_bins: int) -> list[np.ndarray]:
    """Compute the bin thresholds for each numeric feature.

    Features with at most `max_bins` distinct values get one bin per value. Others use exact class-weighted quantiles.
    """
    if not (features := data.numeric_columns):
        return []
    ranked_df = data.ranked_numbers
    positive_cdf, negative_cdf = (
        (F.col(f"running_{name}") - F.col(name) / 2) / F.col(f"total_{name}")
        for name in ("positives", "negatives")
    )
    quantile = F.floor((positive_cdf + negative_cdf) / 2 * max_bins)
    bin_index = F.when(
        F.col("total_values") <= max_bins, F.col("running_values")
    ).otherwise(quantile)
    bin_ranges_df = ranked_df.groupBy("feature", bin_index).agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest")
    )
    thresholds = {feature: [] for feature in features}
    for lower_bin, upper_bin in pairwise(
        sorted(collect_bounded(bin_ranges_df, len(features) * max_bins, "bins"))
    ):
        if lower_bin.feature == upper_bin.feature:
            thresholds[lower_bin.feature].append(
                (lower_bin.highest + upper_bin.lowest) / 2
            )
    return [np.array(edges) for edges in thresholds.values()]


def _encode_batches(
    batches: Iterator[pa.RecordBatch], numeric: Sequence[np.ndarray], layout: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, labels, *features = (column.to_numpy() for column in batch.columns)
        codes = [
            len(edges) - edges.searchsorted(values)
            for edges, values in zip(numeric, features, strict=False)
        ]
        rows = np.empty(batch.num_rows, layout)
        rows["key"], rows["label"], rows["codes"] = (
            keys | 1,
            labels,
            np.transpose(codes + features[len(codes) :]),
        )
        chunks = [
            rows[start : start + _ROWS_PER_PIECE].tobytes()
            for start in range(0, len(rows), _ROWS_PER_PIECE)
        ]
        yield pa.record_batch({"piece": pa.array(chunks, pa.binary())})


def _assemble_blocks(
    pieces: Iterator[Row], layout: np.dtype
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batched(pieces, _PIECES_PER_BLOCK):
        rows = np.frombuffer(b"".join(row.piece for row in batch), layout)
        yield tuple(rows[name].T.copy() for name in layout.names)
