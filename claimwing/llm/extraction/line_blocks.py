"""Extract a page's main text using the text density of line blocks.

After the markup is stripped, line lengths are summed over a sliding window. An article appears as a dense span in
which these sums rise sharply and later drop to zero. Text is kept from the start of the rise, where the heading is,
to the drop.

Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.llm.extraction.markup import LINES_SCHEMA, strip_markup
from claimwing.llm.rows import make_row_udf, text_or_empty, with_derived_columns


@dataclass(frozen=True)
class LineBlockSettings:
    """Settings for detecting and scoring dense spans of text.

    The sliding window covers `n_lines` lines. A span is dense if its peak window sum reaches `surge_chars` characters
    or, on a sparser page, the page's highest sum. Dense spans scoring at least `min_share` of the top score are kept.
    A span's peak and score are multiplied by `prominence_factor` for each prominence point of its most prominent line.
    """

    n_lines: int = 3
    surge_chars: int = 86
    min_share: float = 0.6
    prominence_factor: float = 6.0


DEFAULT_BLOCK_SETTINGS = LineBlockSettings()


def extract_main_text(
    pages_df: DataFrame,
    html: str = "html",
    settings: LineBlockSettings = DEFAULT_BLOCK_SETTINGS,
) -> DataFrame:
    """Add each page's main text as `text`, and its length in code points as `n_chars`.

    HTML entities are decoded, runs of ASCII whitespace are collapsed to one space, and blocks are joined with a space
    in document order. Null, empty or boilerplate-only HTML produces empty text. Pages are processed in full regardless
    of length, and spans with tied scores are all kept. Duplicate rows get the same text, and empty input produces
    empty output.
    """
    lines = make_row_udf(strip_markup, LINES_SCHEMA)(text_or_empty(html))
    extracted_df = with_derived_columns(
        pages_df, lines, lambda page_lines: {"text": main_text(page_lines, settings)}
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(
    lines: Column, settings: LineBlockSettings = DEFAULT_BLOCK_SETTINGS
) -> Column:
    """Concatenate the text of the highest-scoring dense spans in a `LINES_SCHEMA` array."""

    def filter_by_peak(spans: Column) -> Column:
        threshold = F.least(F.lit(settings.surge_chars), F.array_max(spans["peak"]))
        return _evaluate_once(
            threshold,
            lambda min_peak: F.filter(spans, lambda span: span["peak"] >= min_peak),
        )

    def filter_by_score(spans: Column) -> Column:
        threshold = settings.min_share * F.array_max(spans["strength"])
        return _evaluate_once(
            threshold,
            lambda min_score: F.filter(
                spans, lambda span: span["strength"] >= min_score
            ),
        )

    content_spans = F.filter(
        _find_candidate_spans(lines, settings.n_lines),
        lambda span: F.array_max(span["weight"]) > 0,
    )
    scored_spans = F.transform(
        content_spans, lambda span: _measure_span(span, settings)
    )
    return F.array_join(
        _evaluate_once(_evaluate_once(scored_spans, filter_by_peak), filter_by_score)[
            "text"
        ],
        " ",
    )


def _find_candidate_spans(lines: Column, window_size: int) -> Column:
    """Return the contiguous spans of lines whose sliding window sums are nonzero."""

    def extract_nonzero_spans(sums: Column) -> Column:
        def has_text(index: Column) -> Column:
            return F.coalesce(F.get(sums, index), F.lit(0)) > 0

        indices = F.sequence(F.lit(0), F.size(sums))
        starts = F.filter(indices, lambda index: has_text(index) & ~has_text(index - 1))
        ends = F.filter(indices, lambda index: has_text(index - 1) & ~has_text(index))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.transform(
                F.sequence(start, end - 1), lambda i: lines[i]
            ),
        )

    return _evaluate_once(
        _window_sums(lines, lambda line: F.length(line["text"]), window_size),
        extract_nonzero_spans,
    )


def _measure_span(span: Column, settings: LineBlockSettings) -> Column:
    """Return a span's boosted peak window sum and total weight, and its text without leading or trailing link lines."""
    boost = F.pow(F.lit(settings.prominence_factor), F.array_max(span["prominence"]))
    peak = F.array_max(
        _window_sums(span, lambda line: line["weight"], settings.n_lines)
    )
    total_weight = F.aggregate(
        span["weight"], F.lit(0).cast("long"), lambda acc, weight: acc + weight
    )
    content_indices = F.transform(
        span, lambda line, index: F.when(line["weight"] > 0, index)
    )
    texts = F.transform(
        F.sequence(F.array_min(content_indices), F.array_max(content_indices)),
        lambda index: span[index]["text"],
    )
    text = F.array_join(F.filter(texts, lambda line: F.trim(line) != ""), " ")
    return F.struct(
        (boost * peak).alias("peak"),
        (boost * total_weight).alias("strength"),
        text.alias("text"),
    )


def _window_sums(
    lines: Column, metric: Callable[[Column], Column], window_size: int
) -> Column:
    """Sum `metric` over a trailing window of `window_size` lines ending at each line."""

    def sum_window(line: Column, index: Column) -> Column:
        preceding = (
            F.coalesce(metric(F.get(lines, index - lag)), F.lit(0))
            for lag in range(1, window_size)
        )
        return sum(preceding, metric(line))

    return F.transform(lines, sum_window)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside an array lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]
