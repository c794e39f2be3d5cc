"""A learned index from ranks to ascending offsets (Boffa, Ferragina and Vinciguerra, ALENEX 2021).

A piecewise linear model predicts each offset within an error bound, and a one-byte residual per rank makes the
prediction exact. This uses about an eighth of the memory of the raw offsets.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from stockwright.llm.batches import lengths_to_offsets

MAX_ERROR = np.iinfo(np.int8).max
MAX_SEGMENT_LENGTH = 512
# Slopes are fixed-point numbers, so predictions are identical across machines.
SLOPE_BITS = 16


@dataclass(frozen=True)
class RankIndex:
    """Piecewise linear index with contiguous segments starting at ``first_ranks`` and one residual per rank."""

    first_ranks: np.ndarray
    intercepts: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, max_error: int = MAX_ERROR) -> Self:
        """Fit linear segments to the offsets, bisecting any segment whose error exceeds ``max_error``.

        Each segment takes its slope from its endpoints, with the intercept midway between the extreme deviations.
        """
        if not 0 <= max_error <= MAX_ERROR:
            raise ValueError(f"the error bound must be between 0 and {MAX_ERROR}")
        residuals = np.empty(len(offsets), np.int8)
        segments = [np.empty((0, 3), np.int64)]
        starts = np.arange(0, len(offsets), MAX_SEGMENT_LENGTH)
        ends = np.minimum(starts + MAX_SEGMENT_LENGTH, len(offsets))
        while len(starts):
            lengths = ends - starts
            flat_starts = lengths_to_offsets(lengths)[:-1]
            slopes = (
                (offsets[ends - 1] - offsets[starts]) << SLOPE_BITS
            ) // np.maximum(lengths - 1, 1)
            local_ranks = np.arange(lengths.sum()) - np.repeat(flat_starts, lengths)
            ranks = np.repeat(starts, lengths) + local_ranks
            detrended = offsets[ranks] - (
                local_ranks * np.repeat(slopes, lengths) >> SLOPE_BITS
            )
            max_detrended = np.maximum.reduceat(detrended, flat_starts)
            intercepts = (
                np.minimum.reduceat(detrended, flat_starts) + max_detrended
            ) // 2
            residuals[ranks] = detrended - np.repeat(intercepts, lengths)

            within_bound = max_detrended - intercepts <= max_error
            segments.append(np.column_stack([starts, intercepts, slopes])[within_bound])
            midpoints = (starts + ends)[~within_bound] // 2
            starts = np.concatenate([starts[~within_bound], midpoints])
            ends = np.concatenate([midpoints, ends[~within_bound]])
        segment_table = np.concatenate(segments)
        return cls(*segment_table[np.argsort(segment_table[:, 0])].T, residuals)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Return the approximate offsets of the given ranks, without residual correction."""
        segment = np.searchsorted(self.first_ranks, ranks, side="right") - 1
        return self.intercepts[segment] + (
            (ranks - self.first_ranks[segment]) * self.slopes[segment] >> SLOPE_BITS
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact offsets of the given ranks."""
        return self.predict(ranks) + self.residuals[ranks]
