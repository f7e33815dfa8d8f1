"""Tests for cross-site boilerplate removal: parity with SQL, threshold behavior and edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimwing.llm import queries, sql
from claimwing.llm.line_dedup import (
    BoilerplateRule,
    find_cross_site_lines,
    explode_hashed_lines,
    remove_cross_site_lines,
)
from claimwing.operators.frames import create_small_dataframe
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, session_settings
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    make_edge_case_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def test_query_matches_reference_sql(spark, small_data):
    cleaned_df = queries.documents_without_boilerplate(spark, small_data)
    assert_matches_corpus_sql(
        cleaned_df, small_data, sql.DOCUMENTS_WITHOUT_BOILERPLATE_SQL
    )
    assert not cleaned_df.filter("n_lines_removed > 0").isEmpty()


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    site_counts = [3, *range(190, 211), 900]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site{site}",
        )
        for site in range(900)
    ]
    rule = BoilerplateRule(min_sites=200, sketch_bits=6, standard_errors=4)
    with session_settings(spark, LARGE_DATA_CONF):
        docs_df = create_small_dataframe(spark, rows, SCHEMA).repartition(4)
        cross_site_lines = find_cross_site_lines(
            explode_hashed_lines(docs_df, "source"), rule
        ).collect()
        first_text = (
            remove_cross_site_lines(docs_df, rule=rule)
            .filter("doc_id = 0")
            .first()
            .text
        )
    assert sorted(row.n_sites for row in cross_site_lines if row.is_exact) == list(
        range(200, 211)
    )
    assert sum(not row.is_exact for row in cross_site_lines) == 1
    assert first_text.split("\n") == [f"on {n} sites" for n in site_counts if n < 200]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}\nshared" for n in range(30_000))
    expected_by_row = {
        (10, "first\n\n shared\t\r\nlast\nshared\n", "a"): ("first\n\nlast\n", 2),
        (11, "shared", "b"): ("", 1),
        (12, "shared\nown\n ", None): ("own\n ", 1),
        (13, "own\nown\n ", "c"): ("own\nown\n ", 0),
        (14, "own", "c"): ("own", 0),
        (None, "shared\nnameless", "c"): ("nameless", 1),
        (15, long_text, "c"): (long_text.replace("\nshared", ""), 30_000),
    }
    rows = [
        *((doc_id, text, "a") for doc_id, text in make_edge_case_rows()),
        *expected_by_row,
        (11, "shared", "b"),
    ]
    docs_df = with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
    cleaned_df = remove_cross_site_lines(docs_df, rule=BoilerplateRule(min_sites=2))
    assert cleaned_df.columns == [*docs_df.columns, "n_lines_removed"]
    expected = [(row[0], *expected_by_row.get(row, (row[1], 0))) for row in rows]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines_removed").collect(), expected
    )
    assert remove_cross_site_lines(docs_df.filter(F.lit(False))).isEmpty()
