"""Hashing arrays of 64-bit numbers inside tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Hash unsigned arrays, position by position, into one. The order of the arrays matters."""
    mixed = parts[0]
    for part in parts[1:]:
        mixed = mixed * _GOLDEN_GAMMA + part
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIER_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIER_2
    return mixed ^ (mixed >> 31)
