"""Test that packing round-trips token ids exactly and that the segment tree matches a linear search."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimwing.errors import InvalidInputError
from claimwing.llm import queries, recipe
from claimwing.llm.packing.best_fit import (
    best_fit,
    pack_sequences,
    assign_chunks_to_sequences,
)
from claimwing.llm.packing.pieces import (
    TextEncoder,
    TokenizerSpec,
    tokenize_into_chunks,
)
from claimwing.llm.tables import read_corpus_table
from claimwing.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

CHUNKS_SCHEMA = "doc_id bigint, start bigint, length bigint, pool string, offset string"


def tokenize_rows(tokenizer_spec, rows):
    tokenizer = Tokenizer.from_file(tokenizer_spec.path)
    return [
        (
            doc_id,
            [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                tokenizer_spec.end_id,
            ],
        )
        for doc_id, text in rows
    ]


def sequence_lengths(assignments):
    length_by_sequence = defaultdict(int)
    for chunk in sorted(assignments, key=lambda chunk: chunk.offset):
        assert chunk.offset == length_by_sequence[chunk.sequence_id]
        length_by_sequence[chunk.sequence_id] += chunk.length
    return list(length_by_sequence.values())


@settings(database=None, deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_assigns_each_chunk_to_tightest_bin(case):
    capacity, lengths = case
    free_space = []
    for length, (bin_index, offset) in zip(
        lengths, best_fit(lengths, capacity), strict=True
    ):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        assert (
            free_space[bin_index]
            == capacity - offset
            == min(space for space in free_space if space >= length)
        )
        free_space[bin_index] -= length


def test_packing_query_covers_every_token_once_with_little_padding(spark, small_data):
    rows = (
        read_corpus_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            start,
            len(chunk_tokens := ids[start : start + 4096]),
            zlib.crc32(np.array(chunk_tokens, "<u4").tobytes()),
            len(ids),
        )
        for doc_id, ids in tokenize_rows(recipe.load_vocabulary(), rows)
        for start in range(0, len(ids), 4096)
    ]
    assignments = queries.packed_pieces(spark, small_data).collect()
    assert sorted(chunk[:5] for chunk in assignments) == sorted(expected)
    lengths = sequence_lengths(assignments)
    assert max(lengths) == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


@pytest.mark.parametrize("remembered_bytes", [0, 2000, 1 << 20])
def test_word_cache_preserves_token_ids_and_respects_byte_limit(remembered_bytes):
    tokenizer = Tokenizer.from_file(recipe.load_vocabulary().path)
    encoder = TextEncoder(tokenizer, remembered_bytes)
    for texts in (
        [""],
        [generate_text(1, 900), " "],
        ["xyz" * 3000, generate_text(2, 900)],
        [generate_text(1, 900)],
    ):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
    cache_arrays = [
        value
        for value in vars(encoder).values()
        if isinstance(value, pa.Array | np.ndarray)
    ]
    assert sum(array.nbytes for array in cache_arrays) <= remembered_bytes


def test_encoder_matches_tokenizer_on_mixed_letters_punctuation_and_whitespace():
    tokenizer = Tokenizer.from_file(recipe.load_vocabulary().path)
    encoder = TextEncoder(tokenizer)

    @settings(database=None, deadline=None, max_examples=500)
    @given(
        st.lists(
            st.sampled_from([*"astAéΣ7.,.,'~!  \n\xa0\u0301", "<|endoftext|>"])
        ).map("".join)
    )
    def assert_matches_tokenizer(text):
        (ids,) = encoder.encode(pa.array([text]))
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_matches_tokenizer()


def test_word_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        "claimwing.llm.packing.pieces.word_hashes",
        lambda words: np.uint64(list(map(len, words))),
    )
    tokenizer = Tokenizer.from_file(recipe.load_vocabulary().path)
    encoder = TextEncoder(tokenizer)
    for text in (generate_text(1, 300), generate_text(2, 300), generate_text(1, 300)):
        (ids,) = encoder.encode(pa.array([text]))
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_pooled_assignments_are_independent_of_partitioning(spark):
    chunks_df = create_small_dataframe(
        spark,
        [(n, 0, n * 37 % 64 + 1, "extra", "extra") for n in range(2000)],
        CHUNKS_SCHEMA,
    )
    first, second = (
        sorted(
            assign_chunks_to_sequences(
                chunks_df.repartition(n), 64, pool_tokens=30_000
            ).collect()
        )
        for n in (1, 7)
    )
    assert first == second and {chunk.pool for chunk in first} == {"extra"}
    assert len({chunk.sequence_id >> 32 for chunk in first}) == 5
    assert sum(lengths := sequence_lengths(first)) > 0.95 * 64 * len(lengths)


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, file_name):
    tokenizer_spec = TokenizerSpec.named(file_name, 2)
    context_length = 100
    rows = [
        *make_edge_case_rows(),
        (8, "It's  ΟΔΟΣ é ́a b\x1cc   <|endoftext|>x ~ a~b 12,5\x85"),
    ]
    chunks_df = tokenize_into_chunks(
        with_conflicting_columns(make_documents_df(spark, rows)),
        tokenizer_spec,
        context_length,
    )
    actual = Counter()
    for sequence in pack_sequences(
        chunks_df, -1, context_length, pool_tokens=100_000
    ).collect():
        n_padding = (
            0
            if sequence.n_tokens.bit_count() == 1
            else context_length - sequence.n_tokens
        )
        *chunks, padding = np.split(sequence.input_ids, np.cumsum(sequence.lengths))
        assert padding.tolist() == [-1] * n_padding
        actual.update(
            zip(
                sequence.doc_ids,
                sequence.starts,
                (tuple(chunk.tolist()) for chunk in chunks),
                strict=True,
            )
        )
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + context_length]))
        for doc_id, ids in tokenize_rows(tokenizer_spec, rows)
        for start in range(0, len(ids), context_length)
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(InvalidInputError):
        assign_chunks_to_sequences(
            create_small_dataframe(
                spark, [(1, 0, 5, "", ""), (2, 0, length, "", "")], CHUNKS_SCHEMA
            ),
            64,
        )


def test_handles_empty_input(spark):
    assert pack_sequences(
        tokenize_into_chunks(make_documents_df(spark, []), recipe.load_vocabulary()), 0
    ).isEmpty()
