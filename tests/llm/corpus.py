"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimwing.llm.tables import CORPUS_TABLES
from claimwing.operators.frames import create_small_dataframe
from tests.helpers import assert_same_rows

SYLLABLES = "ba de fi go ku la me ni or pu ra se ti vo wa an en ist".split()


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate random text that compresses about as well as real prose."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return documents with null, empty, blank, non-ASCII and very long text, a null id and a duplicate row."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (4, "Ünï çödé text 𝒳 \x00 ends\r\n"),
        (5, generate_text(5, 150_000)),
        (6, generate_text(6, 60)),
        (6, generate_text(6, 60)),
        (None, generate_text(7, 60)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs."""
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns, or need quoting."""
    names = (
        "working Working_ row_key decided_key decided_value kept keep_id node digest hub bucket component_id size "
        "group shard slot place removed parts line n_copies copy rate features label terms probability domain start "
        "length ids pool offset spans n_words fault _salt a.b"
    )
    return df.withColumns({name: F.lit("extra") for name in names.split()})


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int | None, Row]:
    """Collect rows into a dict keyed by `id_column`."""
    return {row[id_column]: row for row in df.collect()}


def assert_matches_corpus_sql(
    result_df: DataFrame, data_dir: str, statement: str
) -> None:
    """Assert that a DataFrame's columns and rows match a DuckDB query over the corpus tables in `data_dir`."""
    connection = duckdb.connect()
    for table in CORPUS_TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    expected = connection.execute(statement)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df.collect(), expected.fetchall())
