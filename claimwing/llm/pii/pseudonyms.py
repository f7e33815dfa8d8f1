"""Replace PII with keyed, format-preserving pseudonyms.

A pseudonym depends only on the value and the key. Equal values therefore map consistently across documents, corpora
and runs, distinct values never collide, and no lookup table is built or shuffled. Anyone with the key can reverse the
pseudonyms, so protect it as you would the raw data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.llm.pii.feistel import FeistelCipher
from claimwing.llm.pii.formats import FORMATS
from claimwing.llm.rows import make_row_udf, with_derived_columns

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

# Every PII value contains a digit or an at sign within `_MAX_LOOKBACK_CHARS` characters of its start.
_ANCHOR_PATTERN = re.compile(r"[0-9@]+")
_MAX_LOOKBACK_CHARS = 64
_VALUE_START_PATTERN = re.compile(r"(?<![^\W_])[\w+(]")


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in `text`, and add `n_replaced` and `spans` (the kind and offsets of each pseudonym).

    Card numbers and IBANs must pass their checksums, and social security numbers, IP addresses and dates must be
    valid; their pseudonyms are valid too. Phone numbers and the local parts of email addresses are matched by pattern
    only. All other text is unchanged. Spans are zero-based, end-exclusive code point offsets into the output text. If
    matches overlap, the leftmost is replaced. Slash-separated dates are parsed month-first where possible.

    Null and empty texts are returned unchanged with no spans. Texts are scanned in full regardless of length,
    duplicate rows get identical output, and an empty input yields an empty DataFrame.
    """
    return _replace_pii(docs, FeistelCipher(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize`, with the same output columns and edge-case handling.

    Dates are restored to the same day, but may gain a leading zero or a full month name. A slash-separated day-first
    date is not restored correctly if its pseudonym also parses as month-first.
    """
    return _replace_pii(docs, FeistelCipher(key, inverse=True))


def _replace_pii(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("The key must not be empty.")

    def build_output_columns(udf_result: Column) -> dict[str, Column]:
        spans = F.coalesce(udf_result["spans"], F.array().cast(_SPANS_TYPE))
        return {
            "text": F.coalesce(udf_result["text"], F.col("text")),
            "n_replaced": F.size(spans),
            "spans": spans,
        }

    # Texts that cannot contain a match are not sent to Python, and unchanged texts are not sent back.
    candidate_text = F.when(F.col("text").rlike(_ANCHOR_PATTERN.pattern), F.col("text"))
    return with_derived_columns(
        docs,
        make_row_udf(
            partial(_replace_pii_in_text, cipher), f"text string, spans {_SPANS_TYPE}"
        )(candidate_text),
        build_output_columns,
    )


def _replace_pii_in_text(
    cipher: FeistelCipher, text: str | None
) -> tuple[str, list[tuple[str, int, int]]] | None:
    parts = []
    spans = []
    last_end = 0
    offset_shift = 0
    for start in _find_candidate_starts(text or ""):
        for kind, pattern, rewrite in FORMATS if start >= last_end else ():
            if (match := pattern.match(text, start)) and (
                pseudonym := rewrite(match, cipher)
            ):
                parts += [text[last_end:start], pseudonym]
                spans.append(
                    (kind, start + offset_shift, start + offset_shift + len(pseudonym))
                )
                last_end = match.end()
                offset_shift = offset_shift + len(pseudonym) - len(match[0])
                break
    return ("".join(parts) + text[last_end:], spans) if spans else None


def _find_candidate_starts(text: str) -> Iterator[int]:
    last_end = 0
    for anchor in _ANCHOR_PATTERN.finditer(text):
        for match in _VALUE_START_PATTERN.finditer(
            text, max(last_end, anchor.start() - _MAX_LOOKBACK_CHARS), anchor.end()
        ):
            yield match.start()
        last_end = anchor.end()
