"""A compact, mergeable quantile sketch with a guaranteed bound on rank error.

The sketch is a sorted subset of the values, each with its minimum and maximum possible rank (Greenwald and Khanna,
2001 and 2004). Merging two summaries preserves the relative error, and compression uses the remaining error budget.
For an error e, about 1.5 / e values are retained. If the values drift, that grows logarithmically with their count.
"""

from typing import NamedTuple

import numpy as np


class RankSummary(NamedTuple):
    """A quantile sketch with 1-based ranks. The first and last values are the exact minimum and maximum."""

    values: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(
        cls, values: np.ndarray, count: int, rank_tolerance: float = 0.0
    ) -> "RankSummary":
        """Build a summary from sorted values at evenly spaced ranks up to `count`, each within `rank_tolerance`."""
        ranks = np.linspace(1, count, len(values))
        tolerances = np.full(len(values), rank_tolerance)
        tolerances[[0, -1]] = 0
        return cls(
            values,
            np.maximum(1, np.floor(ranks - tolerances)),
            np.minimum(count, np.ceil(ranks + tolerances)),
        )

    @property
    def size(self) -> int:
        return int(self.least[-1])

    def _among(self, other: "RankSummary", side: str) -> np.ndarray:
        insertion_points = np.searchsorted(other.values, self.values, side)
        min_offsets = np.append(0, other.least)[insertion_points]
        max_offsets = np.append(other.greatest - 1, other.size)[insertion_points]
        return np.stack(
            [self.values, self.least + min_offsets, self.greatest + max_offsets]
        )

    def merged(self, other: "RankSummary") -> "RankSummary":
        combined = np.hstack([self._among(other, "left"), other._among(self, "right")])
        return RankSummary(*combined[:, np.argsort(combined[0], kind="stable")])

    def thinned(self, rank_error: float) -> "RankSummary":
        """Return a compressed summary, dropping values whose neighbours are at most `rank_error * size` ranks apart.

        A value with tighter rank bounds than both neighbours is retained, because later merges depend on it.
        """
        interior = np.arange(1, len(self.values) - 1)
        uncertainty = self.greatest - self.least
        within_error = (
            self.greatest[interior + 1] - self.least[interior - 1]
            <= rank_error * self.size
        )
        removable = interior[
            within_error
            & (
                uncertainty[interior]
                >= np.minimum(uncertainty[interior - 1], uncertainty[interior + 1])
            )
        ][::2]
        return (
            RankSummary(*np.delete(self, removable, axis=1)).thinned(rank_error)
            if len(removable)
            else self
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return a value ranked at or shortly after each 0-based position."""
        return self.values[np.searchsorted(self.least, positions + 1)]
