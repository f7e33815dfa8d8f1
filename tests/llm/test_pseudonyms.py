"""Test that pseudonymization is format-preserving, consistent across documents and reversible with the key."""

from __future__ import annotations

import re
from datetime import date, datetime
from ipaddress import IPv6Address

import pytest

from claimwing.llm import queries, recipe
from claimwing.llm.pii.feistel import FeistelCipher
from claimwing.llm.pii.pseudonyms import pseudonymize, restore
from claimwing.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# The key and all PII in this module are synthetic or taken from published examples.
KEY = b"a key for the tests"
PII_SAMPLES = {
    "4111111111111111": "card",
    "5555 5555 5555 4444": "card",
    "3782-822463-10005": "card",
    "9792 0200 0000 0001": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "078-05-1120": "ssn",
    "192.0.2.17": "ip",
    "2001:db8::8A2E:370:7334": "ip",
    "+1 (017) 555-0113": "phone",
    "+49 30 901820": "phone",
    "202-555-0143": "phone",
    "(202) 555 0143": "phone",
    "o'brien@example.com": "email",
    "Jane.Doe_77@example.com": "email",
    "éloïse.straße@mail.example.org": "email",
    "1984-02-29": "date",
    "12/31/1999": "date",
    "31.12.1999": "date",
    "14 March 2001": "date",
    "October 15, 1975": "date",
    "March 23rd, 2001": "date",
    "13. März 2001": "date",
    "14 juillet 1989": "date",
    "15 de mayo de 2010": "date",
}
NON_PII_SAMPLES = (
    "4111111111111112 x4111111111111111 GB83WEST12345698765432 000-12-3456 256.1.1.1 1.2.3.4.5 2023-02-30 v4.0 1984 a@b"
    " 12:30:45 rows[1::2] 00:1a:2b:3c:4d:5e 1700000000000004 31. Februar 2001"
)


def pseudonymize_texts(spark, texts, key=KEY):
    results = collect_by_id(
        pseudonymize(make_documents_df(spark, enumerate(texts)), key)
    )
    return [results[doc_id] for doc_id in range(len(texts))]


def shape(value):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in value
    )


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation_without_fixed_points(size):
    ciphertexts = [
        FeistelCipher(KEY).permute(value, size, "test") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size)) and all(
        ciphertext != value for value, ciphertext in enumerate(ciphertexts)
    )
    assert [
        FeistelCipher(KEY, inverse=True).permute(ciphertext, size, "test")
        for ciphertext in ciphertexts
    ] == list(range(size))


def test_pseudonyms_preserve_format_and_round_trip_for_every_pii_kind(spark):
    texts = [f"Sée 𝒳 ({value})." for value in PII_SAMPLES]
    results = pseudonymize_texts(spark, texts)
    for (value, kind), row in zip(PII_SAMPLES.items(), results, strict=True):
        (span,) = row.spans
        pseudonym = row.text[span.start : span.end]
        assert (span.kind, row.text) == (
            kind,
            f"Sée 𝒳 ({pseudonym}).",
        ) and pseudonym != value
        assert shape(pseudonym) == shape(value) or (kind == "date" and " " in value)
    # A pseudonym must itself be a valid value for restore() to detect it.
    restored_df = restore(
        make_documents_df(spark, enumerate(row.text for row in results)), KEY
    )
    assert [row.text for row in restored_df.orderBy("doc_id").collect()] == texts


def test_format_variants_get_consistent_pseudonyms_across_documents(spark):
    variants = [
        ("4111111111111111", "4111-1111-1111-1111"),
        ("+1 (202) 555-0143", "1-202-555-0143"),
        ("jane7@example.com", "JANE7@Example.com"),
    ]
    texts = [
        row.text
        for row in pseudonymize_texts(
            spark, [*sum(variants, ()), "2001-03-14", "14 March 2001"]
        )
    ]
    normalized = [re.sub(r"\W", "", text).lower() for text in texts[:-2]]
    assert normalized[::2] == normalized[1::2]
    assert (
        date.fromisoformat(texts[-2]) == datetime.strptime(texts[-1], "%d %B %Y").date()
    )
    assert (
        pseudonymize_texts(spark, [variants[0][0]], b"another key")[0].text != texts[0]
    )


def test_ignores_invalid_values_and_detects_adjacent_pii(spark):
    adjacent_pii_text = (
        " ".join(PII_SAMPLES).replace("901820 ", "901820, ") + " 2020-01-02T10:00"
    )
    non_pii_row, pii_row = pseudonymize_texts(
        spark, [NON_PII_SAMPLES, adjacent_pii_text]
    )
    assert (non_pii_row.text, non_pii_row.n_replaced) == (NON_PII_SAMPLES, 0)
    assert [span.kind for span in pii_row.spans] == [*PII_SAMPLES.values(), "date"]
    assert pii_row.text[pii_row.spans[-1].end :] == "T10:00"


def test_detects_pii_next_to_words_and_in_ranges(spark):
    expected_kinds = {
        "BE68 5390 0754 7034 EUR": ["iban"],
        "BE68 5390 0754 7034 2001": ["iban"],
        "192.0.2.1-192.0.2.9": ["ip", "ip"],
        "10/11/2020-12/11/2020": ["date", "date"],
        "scan_2001-03-14_card_4111111111111111.pdf": ["date", "card"],
        "[2001:db8::1]:443 on 12-Mar-2001": ["ip", "date"],
    }
    results = pseudonymize_texts(spark, list(expected_kinds))
    assert [[span.kind for span in row.spans] for row in results] == list(
        expected_kinds.values()
    )
    assert [row.text.split()[-1] for row in results[:2]] == ["EUR", "2001"]


def test_date_and_ipv6_pseudonyms_are_consistent_across_languages_and_notations(spark):
    dates = [
        "14 July 1989",
        "14th of July 1989",
        "14. Juli 1989",
        "14 juillet 1989",
        "14 de julio de 1989",
    ]
    compressed_ip, expanded_ip, *date_pseudonyms = (
        row.text
        for row in pseudonymize_texts(
            spark, ["2001:db8::a1", "2001:0DB8:0:0:0:0:0:00A1", *dates]
        )
    )
    assert (
        IPv6Address(compressed_ip)
        == IPv6Address(expanded_ip)
        != IPv6Address("2001:db8::a1")
    )
    (day_and_year,) = {
        tuple(map(int, re.findall(r"\d+", text))) for text in date_pseudonyms
    }
    assert day_and_year != (14, 1989)


def test_pseudonymization_query_replaces_pii_reversibly_without_shuffle(
    spark, small_data
):
    result = queries.pseudonymized_documents(spark, small_data)
    assert "Exchange" not in get_physical_plan(result)
    docs = (
        read_corpus_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pseudonymized = collect_by_id(result)
    pii_pattern = r"\w+\.\d+@\S+|\(\d{3}\) 555-\d{4}|\d+\.\d+\.\d+\.\d+"
    pii_values = [
        (doc_id, value)
        for doc_id, text in docs
        for value in re.findall(pii_pattern, text)
    ]
    assert len(pii_values) > 20 and not any(
        value in pseudonymized[doc_id].text for doc_id, value in pii_values
    )
    assert_same_rows(
        restore(result, recipe.get_pseudonym_key(spark))
        .select("doc_id", "text")
        .collect(),
        docs,
    )


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (8, "9" * 100_000), (9, "a." * 50_000 + "@")]
    result = pseudonymize(with_conflicting_columns(make_documents_df(spark, rows)), KEY)
    assert_same_rows(
        result.select("doc_id", "text", "n_replaced", "spans").collect(),
        [(*row, 0, []) for row in rows],
    )
    assert (
        pseudonymize_texts(spark, [generate_text(1, 150_000) + " 192.0.2.17"])[
            0
        ].n_replaced
        == 1
    )
    assert pseudonymize(make_documents_df(spark, []), KEY).isEmpty()
