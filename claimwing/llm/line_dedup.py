"""Remove boilerplate lines that appear on many distinct sites.

A line repeated within one site may be content, but a line shared by many sites is a notice, a licence or a menu.
Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches are fixed-size and mergeable, so a line
that appears on every page costs no more than any other. Estimates are only trusted far from the threshold; lines near
it get an exact distinct count.

Text is split on line feeds, and lines are compared by a 64-bit hash of their whitespace-trimmed content.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.llm.rows import row_key, make_unique_column_name, with_decision
from claimwing.operators.lookup import Lookup
from claimwing.session import materialize

_TRIM_CHARS = " \t\x0b\x0c\r"

# The relative standard error of an HLL sketch with m registers is this factor divided by sqrt(m).
_HLL_ERROR_FACTOR = 1.04


@dataclass(frozen=True)
class BoilerplateRule:
    """Treat lines on at least `min_sites` sites as boilerplate. HLL sketches use 2 ** `sketch_bits` registers."""

    min_sites: int = 5
    sketch_bits: int = 12
    standard_errors: float = 6.0

    @property
    def margin(self) -> int:
        """The error margin around `min_sites` within which an exact count is required."""
        return math.ceil(
            self.min_sites
            * self.standard_errors
            * _HLL_ERROR_FACTOR
            / math.sqrt(2**self.sketch_bits)
        )


DEFAULT_RULE = BoilerplateRule()


def remove_cross_site_lines(
    docs: DataFrame, site: str = "source", rule: BoilerplateRule = DEFAULT_RULE
) -> DataFrame:
    """Remove all lines flagged by `find_cross_site_lines` from `text`, and add `n_lines_removed`.

    All rows are preserved, including duplicates, and other lines are unchanged regardless of their number or length.
    Text that is entirely boilerplate becomes empty, and null text stays null. Blank lines are never removed. Rows with
    a null site do not contribute to site counts but are still cleaned. Empty input returns an empty DataFrame.
    """
    lines = materialize(explode_hashed_lines(docs, site))
    boilerplate = Lookup.measure(
        materialize(find_cross_site_lines(lines, rule).select("line_hash"))
    )
    matched_lines = boilerplate.attach(
        lines, ["line_hash"], spread_by="row_key", how="left_semi"
    )
    matches_per_doc = matched_lines.groupBy("row_key").agg(
        F.collect_set("line_no").alias("line_nos")
    )

    removed_col = make_unique_column_name(docs, "removed")
    lines_col = make_unique_column_name(docs, "parts")
    annotated = with_decision(
        docs, matches_per_doc, "line_nos", removed_col
    ).withColumn(lines_col, F.split("text", "\n"))
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), F.col(removed_col)
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    output_columns = {
        "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
            cleaned_text
        ),
        "n_lines_removed": F.coalesce(F.array_size(removed_col), F.lit(0)),
    }
    return annotated.withColumns(output_columns).drop(removed_col, lines_col)


def explode_hashed_lines(docs: DataFrame, site: str) -> DataFrame:
    """Return one row per non-blank line, with `row_key`, `site_hash`, zero-based `line_no` and `line_hash`."""
    site_hash = F.when(F.col(site).isNotNull(), F.xxhash64(site))
    keyed = docs.select(
        row_key().alias("row_key"),
        site_hash.alias("site_hash"),
        F.split("text", "\n").alias("lines"),
    )
    lines = keyed.select(
        "row_key", "site_hash", F.posexplode("lines").alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(_TRIM_CHARS))
    return lines.filter(trimmed != "").select(
        "row_key", "site_hash", "line_no", F.xxhash64(trimmed).alias("line_hash")
    )


def find_cross_site_lines(
    lines: DataFrame, rule: BoilerplateRule = DEFAULT_RULE
) -> DataFrame:
    """Return `line_hash`, `n_sites` and an `is_exact` flag for each boilerplate line from `explode_hashed_lines`."""
    occurrences = lines.filter(F.col("site_hash").isNotNull()).select(
        "line_hash", "site_hash"
    )
    approx_site_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("site_hash", rule.sketch_bits)
    )
    estimates = occurrences.groupBy("line_hash").agg(approx_site_count.alias("n_sites"))
    candidates = materialize(
        estimates.filter(F.col("n_sites") >= rule.min_sites - rule.margin)
    )
    is_above_margin = F.col("n_sites") > rule.min_sites + rule.margin

    near_threshold = Lookup.measure(
        candidates.filter(~is_above_margin).select("line_hash")
    )
    exact_counts = (
        near_threshold.attach(
            lines, ["line_hash"], spread_by="row_key", how="left_semi"
        )
        .groupBy("line_hash")
        .agg(
            F.count_distinct("site_hash").alias("n_sites"),
            F.lit(True).alias("is_exact"),
        )
        .filter(F.col("n_sites") >= rule.min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .unionByName(exact_counts)
    )
