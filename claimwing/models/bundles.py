"""Bundle low-cardinality features so their histograms can be computed in one pass over a joint code."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Default limit, chosen so that a joint code fits in one byte.
_MAX_JOINT_CODES = 255


class FeatureBundles(NamedTuple):
    """Column cardinalities and the column indices of each bundle, with the highest-cardinality column last."""

    n_codes: Sequence[int]
    columns: list[list[int]]

    @classmethod
    def of(
        cls, n_codes: Sequence[int], max_codes: int = _MAX_JOINT_CODES
    ) -> FeatureBundles:
        """Assign columns to bundles using first-fit decreasing bin packing on cardinality."""
        bundles = []
        for column in sorted(range(len(n_codes)), key=lambda column: -n_codes[column]):
            candidates = [
                bundle
                for bundle in bundles
                if math.prod(n_codes[i] for i in (*bundle, column)) <= max_codes
            ]
            if candidates and n_codes[column] > 1:
                candidates[0].insert(0, column)
            else:
                bundles.append([column])
        return cls(n_codes, bundles)

    @classmethod
    def fewest(cls, n_codes: Sequence[int], max_codes: int) -> FeatureBundles:
        """Pack columns with `of`, then repeatedly shrink the largest bundle without increasing the bundle count."""
        best = cls.of(n_codes, max_codes)
        while (max_size := max(best.sizes())) > max(n_codes):
            if len((candidate := cls.of(n_codes, max_size - 1)).columns) > len(
                best.columns
            ):
                break
            best = candidate
        return best

    def joint_codes(self, codes: np.ndarray) -> list[np.ndarray]:
        """Return one array per bundle containing the joint code of each row."""
        bundle_codes = []
        for (first_column, *other_columns), size in zip(
            self.columns, self.sizes(), strict=True
        ):
            bundle_codes.append(
                codes[first_column].astype(np.min_scalar_type(size - 1), copy=False)
            )
            for column in other_columns:
                bundle_codes[-1] = (
                    bundle_codes[-1] * self.n_codes[column] + codes[column]
                )
        return bundle_codes

    def zeros(self, n_groups: int, dtype: type) -> np.ndarray:
        """Return zero-filled histograms indexed by [bundle, group, joint code]."""
        return np.zeros((len(self.columns), n_groups, max(self.sizes())), dtype)

    def sizes(self) -> list[int]:
        """Return the number of joint codes in each bundle."""
        return [
            math.prod(self.n_codes[column] for column in columns)
            for columns in self.columns
        ]

    def by_column(self, histograms: Iterable[np.ndarray]) -> np.ndarray:
        """Marginalize per-bundle [group, joint code] histograms into one [group, (column, code)] array."""
        marginals = {}
        for (*other_columns, last_column), size, hist in zip(
            self.columns, self.sizes(), histograms, strict=True
        ):
            hist = hist[:, :size]
            for column in other_columns:
                hist = hist.reshape(len(hist), self.n_codes[column], -1)
                marginals[column], hist = np.einsum("gcr->gc", hist), np.einsum(
                    "gcr->gr", hist
                )
            marginals[last_column] = hist
        return np.hstack([marginals[column] for column in range(len(self.n_codes))])
