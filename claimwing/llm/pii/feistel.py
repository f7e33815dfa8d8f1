"""A keyed permutation of any finite integer range (Black and Rogaway, "Ciphers with arbitrary finite domains")."""

from __future__ import annotations

import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import TypeVar

Symbol = TypeVar("Symbol")

_N_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network with an HMAC-SHA-512 round function. Set `inverse` to decrypt with the same key."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Map an integer in [0, `domain_size`) to another. Different tweaks produce independent permutations.

        The network defines a secret cyclic order and each value maps to its neighbour, so there are no fixed points.
        """
        position = self._walk(value, domain_size, tweak, backwards=False)
        return self._walk(
            (position + (-1 if self.inverse else 1)) % domain_size,
            domain_size,
            tweak,
            backwards=True,
        )

    def permute_symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list[Symbol]:
        """Permute a sequence as one mixed-radix integer, keeping each position within its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def _walk(
        self, value: int, domain_size: int, tweak: str, *, backwards: bool
    ) -> int:
        """Apply the network over the smallest square covering the domain, cycle-walking until the result is in range."""
        modulus = math.isqrt(domain_size - 1) + 1

        def round_function(round_index: int, half: int) -> int:
            return int.from_bytes(
                hmac.digest(
                    self.key,
                    f"{domain_size}:{round_index}:{half}:{tweak}".encode(),
                    "sha512",
                )
            )

        while True:
            left, right = divmod(value, modulus)
            if backwards:
                for round_index in reversed(range(_N_ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(_N_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            if (value := left * modulus + right) < domain_size:
                return value
