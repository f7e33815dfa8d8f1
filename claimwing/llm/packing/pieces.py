"""Tokenize documents and split those that exceed the context window into full-length chunks and a remainder."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from claimwing.errors import ConfigurationError
from claimwing.llm.rows import python_value, text_or_empty
from claimwing.llm.words import word_hashes

CONTEXT_LENGTH = 4096

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKEN_ID_BYTES = TOKEN_ID_DTYPE.itemsize

CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_CHUNKS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64())
    | {"ids": pa.binary()}
)

_BATCH_BYTES = 1 << 21
_BATCH_WORDS = 128
_MAX_CACHE_BYTES = 32 << 20
_SEPARATOR = b" ~ "
_SPACING_PROBE = "One  word,\tand\nanother's 12 3 end. e.g.,"

# A comma or period after a letter. Splitting it off reduces the number of distinct words to tokenize.
_TRAILING_PUNCTUATION = r"([a-z])([,.])"

# Overhead per cache entry, excluding the word and its token ids: two offsets, a hash and a row index.
_ENTRY_BYTES = 20


@dataclass(frozen=True)
class TokenizerSpec:
    """The path to a `tokenizers` file and the EOS token id appended to every document."""

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, directory: str | None = None
    ) -> TokenizerSpec:
        """Resolve `file_name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
            raise ConfigurationError(
                f"Set TOKENIZER_DIR to the folder that holds {file_name}."
            )
        return cls(os.path.join(directory, file_name), end_id)


class TextEncoder:
    """Encodes texts as token ids packed into bytes.

    If the tokenizer allows it, texts are encoded word by word and only cache misses are tokenized. The first words
    seen, which tend to be the most frequent, are cached in arrays totaling at most `max_cache_bytes`. Lookups use a
    sorted hash index, then compare the full word to rule out collisions.
    """

    def __init__(
        self, tokenizer: Tokenizer, max_cache_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        self._tokenizer = tokenizer
        self._separator_id = _separator_id(tokenizer)
        self._room = max_cache_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Texts must be non-null."""
        if self._separator_id is None:
            return [
                _encode(self._tokenizer, text).tobytes()
                for text in map(python_value, texts)
            ]
        word_lists = _split_words(texts)
        dict_encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        hashes = word_hashes(dict_encoded.dictionary.to_numpy(zero_copy_only=False))
        order = hashes.argsort()
        ids = (
            self._ids_of(dict_encoded.dictionary.take(order), hashes[order])
            .take(order.argsort())
            .take(dict_encoded.indices)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _ids_of(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Encode words using the cache. Words must be distinct and sorted by hash."""
        starts, ends = (
            self._hashes.searchsorted(hashes, side) for side in ("left", "right")
        )
        cache_rows = pa.array(self._rows).take(pa.array(starts, mask=starts == ends))
        is_new = pc.not_equal(self._words.take(cache_rows), words).fill_null(True)
        new_words = words.filter(is_new)
        new_ids = self._tokenized(new_words)
        self._remember(
            new_words, new_ids, hashes[is_new.to_numpy(zero_copy_only=False)]
        )
        return pc.replace_with_mask(self._ids.take(cache_rows), is_new, new_ids)

    def _tokenized(self, words: pa.Array) -> pa.Array:
        batches = batched(words.to_numpy(zero_copy_only=False), _BATCH_WORDS)
        ids = chain.from_iterable(
            _encode_words(self._tokenizer, self._separator_id, batch)
            for batch in batches
        )
        return pa.array(ids, pa.binary())

    def _remember(self, words: pa.Array, ids: pa.Array, hashes: np.ndarray) -> None:
        entry_sizes = (
            pc.add(pc.binary_length(words), pc.binary_length(ids)).to_numpy()
            + _ENTRY_BYTES
        )
        if n_to_cache := np.count_nonzero(entry_sizes.cumsum() <= self._room):
            insert_positions = self._hashes.searchsorted(hashes[:n_to_cache])
            self._hashes = np.insert(
                self._hashes, insert_positions, hashes[:n_to_cache]
            )
            self._rows = np.insert(
                self._rows, insert_positions, len(self._words) + np.arange(n_to_cache)
            )
            self._words = pa.concat_arrays([self._words, words[:n_to_cache]])
            self._ids = pa.concat_arrays([self._ids, ids[:n_to_cache]])
            self._room -= entry_sizes[:n_to_cache].sum()


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_spec: TokenizerSpec, context_length: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize documents into `CHUNKS_SCHEMA` rows. Every token, including EOS, belongs to exactly one chunk.

    `start` is the chunk's token offset in its document. A null or empty text yields one chunk containing only EOS.
    Texts are never truncated, and duplicate rows yield identical chunks. Only the driver needs the tokenizer file.
    """
    tokenizer = Tokenizer.from_file(tokenizer_spec.path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    eos_bytes = np.array([tokenizer_spec.end_id], TOKEN_ID_DTYPE).tobytes()
    # Python workers reuse a broadcast value across tasks, so storing the encoder in it preserves the word cache.
    # The encoder is created on the worker because executors without this package could not unpickle it from a broadcast.
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = broadcast_state.value.setdefault(
            "encoder", TextEncoder(broadcast_state.value["tokenizer"])
        )
        for batch in chain.from_iterable(map(_split_batch, batches)):
            encoded_docs = zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            )
            chunks = [
                chunk
                for doc_id, ids in encoded_docs
                for chunk in _iter_chunks(doc_id, ids + eos_bytes, context_length)
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*chunks, strict=True)],
                schema=_CHUNKS_ARROW_SCHEMA,
            )
        # The worker outlives the task, and Arrow would otherwise retain the memory used for word splitting.
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        tokenize_partition, CHUNKS_SCHEMA
    )


def _iter_chunks(
    doc_id: int | None, ids: bytes, context_length: int
) -> Iterator[tuple]:
    n_tokens = len(ids) // _TOKEN_ID_BYTES
    for start in range(0, n_tokens, context_length):
        length = min(context_length, n_tokens - start)
        yield doc_id, start, length, n_tokens, ids[
            start * _TOKEN_ID_BYTES : (start + length) * _TOKEN_ID_BYTES
        ]


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    _, starts = np.unique(
        pc.binary_length(batch["text"]).to_numpy().cumsum() // _BATCH_BYTES,
        return_index=True,
    )
    return [
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, batch.num_rows])
    ]


def _split_words(texts: pa.Array) -> pa.Array:
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, _TRAILING_PUNCTUATION, r"\1 \2")
    )


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_ID_DTYPE,
    )


def _separator_id(tokenizer: Tokenizer) -> int | None:
    """Return the id of `_SEPARATOR` if it is a single token and tokenization is whitespace-insensitive, else None."""
    (words,) = _split_words(pa.array([_SPACING_PROBE])).to_pylist()
    per_word_ids = np.concatenate([_encode(tokenizer, word) for word in words])
    ids = _encode(tokenizer, _SEPARATOR.decode())
    return (
        int(ids[0])
        if len(ids) == 1
        and np.array_equal(per_word_ids, _encode(tokenizer, _SPACING_PROBE))
        else None
    )


def _encode_words(
    tokenizer: Tokenizer, separator_id: int, words: Sequence[bytes]
) -> list[bytes]:
    """Encode words as one delimited string for speed, or individually if any word contains the separator."""
    ids = _encode(tokenizer, _SEPARATOR.join(words).decode(errors="replace"))
    boundaries = [-1, *np.flatnonzero(ids == separator_id).tolist(), len(ids)]
    packed_ids = ids.tobytes()
    if len(boundaries) != len(words) + 1:
        return [
            _encode(tokenizer, word.decode(errors="replace")).tobytes()
            for word in words
        ]
    return [
        packed_ids[(prev_end + 1) * _TOKEN_ID_BYTES : end * _TOKEN_ID_BYTES]
        for prev_end, end in pairwise(boundaries)
    ]
