"""Tests that invalid UTF-8 bytes are read as U+FFFD, so one corrupt document cannot fail a job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimwing.llm import recipe
from claimwing.llm.exact_dedup import find_exact_copies
from claimwing.llm.extraction.line_blocks import extract_main_text
from claimwing.llm.near_dedup.dedup import find_near_copies
from claimwing.llm.packing.pieces import tokenize_into_chunks
from claimwing.llm.pii.pseudonyms import pseudonymize
from claimwing.llm.quality import assess_quality
from claimwing.operators.frames import create_small_dataframe
from tests.llm.corpus import collect_by_id, make_documents_df, generate_text

# The texts, their invalid bytes and the pseudonymization key are synthetic test data.
INVALID_UTF8_ROWS = [
    (n, b"caf\xe9 192.0.2.17 " + generate_text(1, 80 + n).encode() + b" cut\xc3")
    for n in range(2)
]

OPERATORS = {
    "quality": assess_quality,
    "exact copies": find_exact_copies,
    "near copies": find_near_copies,
    "extraction": lambda df: extract_main_text(df, html="text"),
    "pseudonyms": lambda df: pseudonymize(df, b"key"),
    "tokens": lambda df: tokenize_into_chunks(df, recipe.load_vocabulary()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_treats_invalid_utf8_as_replacement_character(spark, name):
    invalid_df = create_small_dataframe(
        spark, INVALID_UTF8_ROWS, "doc_id bigint, text binary"
    ).withColumn("text", F.col("text").cast("string"))
    sanitized_df = make_documents_df(
        spark,
        [(doc_id, text.decode(errors="replace")) for doc_id, text in INVALID_UTF8_ROWS],
    )
    actual, expected = (
        collect_by_id(OPERATORS[name](df).drop("row_key", "text"))
        for df in (invalid_df, sanitized_df)
    )
    assert actual == expected
