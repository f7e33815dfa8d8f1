"""Shingle sets and their one-permutation MinHash signatures.

One-permutation hashing (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum in each bin of the
hash range. Optimal densification (Shrivastava, 2017) fills each empty bin from the first non-empty bin in its own
random probe sequence, so that two sets collide in any bin with probability equal to their Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from claimwing.config import SEED
from claimwing.functions.hashing import combine_hashes
from claimwing.llm.words import hash_shingles

SIGNATURE_SCHEMA = "n_shingles bigint, set_digest binary, buckets array<bigint>"


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least `min_percent`.

    Signatures have 2 ** `bin_bits` bins. They are split into the longest LSH bands that keep the false negative
    probability at or below `max_miss_chance` for a pair exactly at the threshold; it is far lower for closer pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bin_bits: int = 8
    max_miss_chance: float = 1e-4
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
            )

    @property
    def n_bins(self) -> int:
        """The length of a signature."""
        return 1 << self.bin_bits

    @property
    def band_length(self) -> int:
        """The number of bins per LSH band, all of which must match for two signatures to share a bucket."""
        lengths = range(1, self.n_bins + 1)
        return max(
            (
                length
                for length in lengths
                if self.miss_chance(length) <= self.max_miss_chance
            ),
            default=1,
        )

    def miss_chance(self, band_length: int) -> float:
        """Return the probability that a pair at the threshold matches in no band (a false negative)."""
        return (1 - (self.min_percent / 100) ** band_length) ** (
            self.n_bins // band_length
        )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the shingle set. Text with fewer than `shingle_words` words has one shingle; blank text has none."""
        words = _words(text)
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    def shingle_hashes(self, text: str) -> np.ndarray:
        """Return the distinct 64-bit hashes of the text's shingles, in ascending order."""
        words = _words(text)
        hashes = np.sort(hash_shingles(words, min(self.shingle_words, len(words))))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def links(self, left_text: str, right_text: str) -> bool:
        """Return whether the exact Jaccard similarity of the two texts' shingle sets meets the threshold."""
        left_set = self.shingles(left_text)
        right_set = self.shingles(right_text)
        n_shared = len(left_set & right_set)
        return n_shared > 0 and 100 * n_shared >= self.min_percent * (
            len(left_set) + len(right_set) - n_shared
        )


DEFAULT_SIMILARITY = SimilaritySettings()


class MinHasher:
    """Computes the `SIGNATURE_SCHEMA` fields for a text."""

    def __init__(self, similarity: SimilaritySettings) -> None:
        self._similarity = similarity
        self._band_length = similarity.band_length
        self._bands = np.arange(similarity.n_bins // self._band_length, dtype=np.uint64)
        bin_indices = np.tile(
            np.arange(similarity.n_bins, dtype=np.uint16), (similarity.n_bins, 1)
        )
        self._probes = np.random.default_rng(similarity.seed).permuted(
            bin_indices, axis=1
        )

    def __call__(self, text: str) -> tuple[int, bytes, np.ndarray]:
        """Return the shingle set's size, digest and LSH bucket for each band. An empty set has no buckets."""
        hashes = self._similarity.shingle_hashes(text)
        buckets = self._buckets(self.signature(hashes)) if len(hashes) else hashes
        return len(hashes), xxhash.xxh3_128_digest(hashes), buckets.view(np.int64)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the densified MinHash signature of `hashes`, which must be sorted and non-empty."""
        bins = (hashes >> (64 - self._similarity.bin_bits)).view(np.int64)
        counts = np.bincount(bins, minlength=self._similarity.n_bins)
        offsets = counts.cumsum() - counts
        empty_bins = np.flatnonzero(counts == 0)
        probes = self._probes[empty_bins]
        offsets[empty_bins] = offsets[
            probes[np.arange(len(empty_bins)), (counts > 0).take(probes).argmax(axis=1)]
        ]
        return hashes[offsets]

    def _buckets(self, signature: np.ndarray) -> np.ndarray:
        band_rows = signature[: self._band_length * len(self._bands)].reshape(
            self._band_length, -1
        )
        return combine_hashes([self._bands, *band_rows])


def _words(text: str) -> list[bytes]:
    return text.encode().lower().split()
