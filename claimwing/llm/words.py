"""Word and shingle hashing helpers that run on executors.

A word is a sequence of characters other than ASCII whitespace, matching `bytes.split` on UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from claimwing.functions.hashing import combine_hashes


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(words: Sequence[bytes], shingle_size: int) -> np.ndarray:
    """Return a 64-bit hash of each word shingle in text order, or an empty array if there are too few words."""
    n_shingles = len(words) - shingle_size + 1
    if not words or n_shingles < 1:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    return combine_hashes(
        [hashes[offset : offset + n_shingles] for offset in range(shingle_size)]
    )
