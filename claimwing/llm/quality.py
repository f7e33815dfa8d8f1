"""Document quality filtering based on compression ratios.

Prose has a predictable compression ratio. Repetitive text compresses far more, and encoded or random data far less.
Zstandard ratios are therefore checked against lower and upper bounds, both for the whole document and for each
fixed-size chunk. The chunk check catches documents whose repetitive and random parts average out to a normal ratio.
Short texts compress worse than long ones, so the bounds depend on length.

Each document is evaluated independently, so there is no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.llm.rows import (
    make_row_udf,
    text_or_empty,
    make_unique_column_name,
    with_derived_columns,
)
from claimwing.llm.words import hash_shingles

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"

WORD_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in WORD_STATISTICS),
        "n_bytes bigint, ratio double, chunk_ratios array<double>",
    ]
)


class CompressionBand(NamedTuple):
    """The lowest and highest acceptable ratio of compressed to original size, for a text of `n_bytes`."""

    n_bytes: int
    low: float
    high: float


# Bounds for Zstandard level 3. Upper bounds exceed 1 for very short texts, where frame overhead outweighs any savings.
PROSE_BANDS = (
    CompressionBand(32, 0.55, 1.45),
    CompressionBand(64, 0.48, 1.25),
    CompressionBand(128, 0.40, 1.10),
    CompressionBand(256, 0.33, 1.00),
    CompressionBand(512, 0.29, 0.87),
    CompressionBand(1024, 0.25, 0.76),
    CompressionBand(4096, 0.19, 0.68),
    CompressionBand(16384, 0.15, 0.62),
    CompressionBand(65536, 0.12, 0.58),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Bounds are interpolated between `bands` on log length, and clamped to the first and last band outside that range.
    A word counts as repeated if it is in an n-gram of `repeat_window` words that occurs more than once in the text.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    compression_level: int = 3


DEFAULT_RULES = QualityRules()


def assess_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Add word statistics, compression metrics and quality check results to each document.

    `word_chars` counts the code points in words, `n_symbols` the characters in `#*$%&|<>`, and `n_dup_lines` the
    non-blank lines that duplicate an earlier line. `base_failed` flags too few words or too many repeated words.
    `fault` is the first rule that failed, and `kept` is true if all rules passed.

    A null or empty text has zero counts and a null `compression_ratio`, and fails with `too_few_words`. A text
    shorter than the chunk size has no chunks; otherwise the chunks cover every byte. Duplicate rows get identical
    results, and an empty input yields an empty DataFrame.
    """
    return with_derived_columns(
        docs, _build_metrics_column(rules), partial(_build_quality_columns, rules)
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving the input schema."""
    kept_col = make_unique_column_name(docs, "kept")
    flagged_docs = with_derived_columns(
        docs,
        _build_metrics_column(rules),
        lambda measures: {kept_col: _build_quality_columns(rules, measures)["kept"]},
    )
    return flagged_docs.filter(F.col(kept_col)).drop(kept_col)


def band_limit(n_bytes: Column, limits: Sequence[tuple[int, float]]) -> Column:
    """Interpolate the limit for `n_bytes` on a log scale, given (length, limit) pairs sorted by ascending length."""
    log_length = F.log2(F.greatest(n_bytes, F.lit(limits[0][0])))
    limit = F.lit(limits[-1][1])
    for (start, start_limit), (end, end_limit) in reversed(list(pairwise(limits))):
        fraction = (log_length - math.log2(start)) / math.log2(end / start)
        limit = F.when(
            n_bytes < end, start_limit + (end_limit - start_limit) * fraction
        ).otherwise(limit)
    return limit


def _build_quality_columns(rules: QualityRules, measures: Column) -> dict[str, Column]:
    lower_bound = partial(
        band_limit, limits=[(band.n_bytes, band.low) for band in rules.bands]
    )
    upper_bound = partial(
        band_limit, limits=[(band.n_bytes, band.high) for band in rules.bands]
    )
    chunk_bounds = lower_bound(F.lit(rules.chunk_bytes)), upper_bound(
        F.lit(rules.chunk_bytes)
    )
    n_chunks = F.size(measures["chunk_ratios"])
    n_outlier_chunks = F.size(
        F.filter(measures["chunk_ratios"], lambda ratio: ~ratio.between(*chunk_bounds))
    )
    is_too_short = measures["n_words"] < rules.min_words
    exceeds_repeat_limit = (
        100 * measures["n_repeat_words"]
        > rules.max_repeat_percent * measures["n_words"]
    )
    failure_reason = (
        F.when(is_too_short, "too_few_words")
        .when(exceeds_repeat_limit, "repeated_words")
        .when(measures["ratio"] < lower_bound(measures["n_bytes"]), "repetitive")
        .when(measures["ratio"] > upper_bound(measures["n_bytes"]), "incompressible")
        .when(n_outlier_chunks > rules.max_odd_chunk_share * n_chunks, "odd_chunks")
    )
    return {
        **{name: measures[name] for name in WORD_STATISTICS},
        "base_failed": is_too_short | exceeds_repeat_limit,
        "kept": failure_reason.isNull(),
        "fault": failure_reason,
        "compression_ratio": measures["ratio"],
        "n_chunks": n_chunks,
        "n_odd_chunks": n_outlier_chunks,
    }


def _build_metrics_column(rules: QualityRules) -> Column:
    return make_row_udf(partial(_compute_text_metrics, rules), _METRICS_SCHEMA)(
        text_or_empty()
    )


def _compute_text_metrics(rules: QualityRules, text: str) -> dict:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    compress = zstandard.ZstdCompressor(level=rules.compression_level).compress
    chunk_size = rules.chunk_bytes
    # The last chunk overlaps the previous one so that all chunks have the same size and bounds.
    chunk_starts = (
        [*range(0, len(data) - chunk_size, chunk_size), len(data) - chunk_size]
        if len(data) >= chunk_size
        else []
    )
    return {
        "n_words": len(words),
        "word_chars": len(text) - _count_bytes(data, _WHITE_SPACE),
        "n_symbols": _count_bytes(data, _SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        "n_bytes": len(data),
        "ratio": len(compress(data)) / len(data) if data else None,
        "chunk_ratios": [
            len(compress(data[start : start + chunk_size])) / chunk_size
            for start in chunk_starts
        ],
    }


def _count_bytes(data: bytes, wanted: bytes) -> int:
    return len(data) - len(data.translate(None, wanted))


def _count_repeated_words(words: list[bytes], shingle_size: int) -> int:
    shingle_hashes = hash_shingles(words, shingle_size)
    sorted_hashes = np.sort(shingle_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(shingle_hashes, duplicate_hashes))
    return int(np.minimum(np.diff(starts), shingle_size).sum()) + shingle_size
