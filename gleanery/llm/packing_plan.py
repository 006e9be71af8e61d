"""Build a bin-packing plan that assigns piece lengths to sequences, using only a histogram of the lengths.

Planning time and plan size depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_FILLERS = 3


class PackingPattern(NamedTuple):
    """The piece lengths packed into one sequence, and the number of sequences that use this combination."""

    lengths: tuple[int, ...]
    sequences: int


class _UnplacedPieces:
    """Counts of the pieces not yet placed, with subset-sum tables for one, two and three available lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        # _ways[k, total] is the number of multisets of k available lengths that sum to total.
        self._ways = np.zeros((_MAX_FILLERS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(self.counts):
            for k in range(1, _MAX_FILLERS + 1):
                self._ways[k, length:] += self._ways[k - 1, :-length]

    def supply(self, lengths: tuple[int, ...]) -> int:
        """Return how many times this combination of lengths can be drawn from the unplaced pieces."""
        return int(
            min(
                self.counts[length] // required
                for length, required in Counter(lengths).items()
            )
        )

    def take(self, pattern: PackingPattern) -> None:
        for length, required in Counter(pattern.lengths).items():
            self.counts[length] -= required * pattern.sequences
            if not self.counts[length]:
                for k in range(_MAX_FILLERS, 0, -1):
                    self._ways[k, length:] -= self._ways[k - 1, :-length]

    def completions(
        self, chosen: tuple[int, ...], gap: int, fillers: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield each available extension of ``chosen`` that fills ``gap`` exactly with ``fillers`` more pieces.

        Results are ordered by their shortest filler, descending, since short pieces are the most useful for later gaps.
        """
        if not self._ways[fillers, gap] or not self.supply(chosen):
            return
        if not fillers:
            yield chosen
            return
        candidates = np.arange(gap // fillers, 0, -1)
        for length in candidates[
            (self.counts[candidates] > 0)
            & (self._ways[fillers - 1, gap - candidates] > 0)
        ].tolist():
            yield from self.completions((*chosen, length), gap - length, fillers - 1)


def _pack_exact_fit(
    unplaced: _UnplacedPieces, capacity: int, fillers: int
) -> Iterator[PackingPattern]:
    """Place pieces longest first, yielding patterns that fill a sequence exactly with ``fillers`` additional pieces."""
    for length in range(capacity, 0, -1):
        while lengths := next(
            unplaced.completions((length,), capacity - length, fillers), None
        ):
            pattern = PackingPattern(lengths, unplaced.supply(lengths))
            unplaced.take(pattern)
            yield pattern


def _pack_best_fit(counts: np.ndarray, capacity: int) -> list[PackingPattern]:
    """Pack with best-fit decreasing: put each piece in the fullest sequence with room, batching identical sequences."""
    by_gap: list[tuple[int, PackingPattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(by_gap, (length,))
            gap, (lengths, n_sequences) = (
                by_gap.pop(idx)
                if idx < len(by_gap)
                else (capacity, PackingPattern((), remaining))
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                by_gap,
                (
                    gap - per_sequence * length,
                    PackingPattern(lengths + (length,) * per_sequence, n_filled),
                ),
            )
            if lengths and n_filled < n_sequences:
                insort(by_gap, (gap, PackingPattern(lengths, n_sequences - n_filled)))
            remaining -= n_filled * per_sequence
    return [pattern for _, pattern in by_gap]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that place every piece: exact fits with up to three fillers, then best fit for the remainder.

    Exact fits can consume short pieces that best fit would have placed without extra sequences, so best fit is tried
    on the remainder after each filler count, and the plan with the fewest sequences is returned.
    """
    unplaced = _UnplacedPieces(counts, capacity)
    plans = []
    exact_patterns = list(_pack_exact_fit(unplaced, capacity, fillers=0))
    for fillers in range(1, _MAX_FILLERS + 1):
        exact_patterns += _pack_exact_fit(unplaced, capacity, fillers)
        plans.append(exact_patterns + _pack_best_fit(unplaced.counts, capacity))
    return min(
        reversed(plans), key=lambda plan: sum(pattern.sequences for pattern in plan)
    )
