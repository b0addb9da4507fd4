"""A learned index over increasing offsets: a piecewise linear model plus exact residuals.

Based on Boffa, Ferragina and Vinciguerra, "A 'Learned' Approach to Quicken and Compress Rank/Select
Dictionaries", 2021. It uses just over one byte per offset, regardless of the offsets' magnitude.
"""

from dataclasses import dataclass

import numpy as np

from rulebatch.llm import ragged


@dataclass(frozen=True, eq=False)
class RankIndex:
    """A rank/select index. Linear segment ``s`` starts at rank ``firsts[s]``, offset ``bases[s]``."""

    firsts: np.ndarray
    bases: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray
    max_error: int

    @classmethod
    def fit(
        cls, offsets: np.ndarray, max_error: int = 127, max_segment_size: int = 2048
    ) -> "RankIndex":
        """Fit one or more strictly increasing offsets, with residuals bounded by ``max_error``.

        Each segment interpolates between its endpoints. Segments that exceed the bound are halved
        and refitted together, so the number of passes is at most the bit length of
        ``max_segment_size``.
        """
        residuals = np.zeros(len(offsets), np.min_scalar_type(-max_error - 1))
        starts = np.arange(0, len(offsets), max_segment_size)
        sizes = np.minimum(max_segment_size, len(offsets) - starts)
        fitted_segments = []
        while len(starts):
            slopes = (offsets[starts + sizes - 1] - offsets[starts]) / np.maximum(
                sizes - 1, 1
            )
            ranks = ragged.concat_ranges(starts, sizes)
            base_ranks = np.repeat(starts, sizes)
            errors = offsets[ranks] - _predict_linear(
                offsets[base_ranks], np.repeat(slopes, sizes), ranks - base_ranks
            )
            residuals[ranks] = errors
            within_bound = (
                np.maximum.reduceat(
                    np.abs(errors), ragged.lengths_to_offsets(sizes)[:-1]
                )
                <= max_error
            )
            fitted_segments.append((starts[within_bound], slopes[within_bound]))
            starts, sizes, half_sizes = (
                starts[~within_bound],
                sizes[~within_bound],
                sizes[~within_bound] // 2,
            )
            starts = np.append(starts, starts + half_sizes)
            sizes = np.append(half_sizes, sizes - half_sizes)
        starts, slopes = map(np.concatenate, zip(*fitted_segments))
        order = starts.argsort()
        return cls(
            starts[order], offsets[starts[order]], slopes[order], residuals, max_error
        )

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Estimate the offsets at the given ranks, to within ``max_error``."""
        segment = self.firsts.searchsorted(ranks, "right") - 1
        return _predict_linear(
            self.bases[segment], self.slopes[segment], ranks - self.firsts[segment]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact offsets at the given ranks."""
        return self.predict(ranks) + self.residuals[ranks]

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the rank of the largest indexed offset <= each given offset, or -1 if none exists.

        Inverting the linear model narrows the range to a few ranks, which are binary searched.
        """
        segment = (self.bases.searchsorted(offsets, "right") - 1).clip(min=0)
        start = self.firsts[segment]
        end = np.append(self.firsts, len(self.residuals))[segment + 1]
        delta = offsets - self.bases[segment]
        slope = self.slopes[segment].clip(min=1)
        low, high = (
            (start + ((delta + margin) / slope).astype(np.int64)).clip(start, end - 1)
            for margin in (-self.max_error - 2, self.max_error + 2)
        )
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_above = self.select(middle) > offsets
            low = np.where(is_above, low, middle)
            high = np.where(is_above, middle - 1, high)
        return np.where(delta < 0, -1, low)


def _predict_linear(
    bases: np.ndarray, slopes: np.ndarray, rank_deltas: np.ndarray
) -> np.ndarray:
    return bases + (slopes * rank_deltas).astype(np.int64)
