"""Build a sequence packing plan from a histogram of chunk lengths.

The running time depends on the sequence capacity, not on the number of chunks: a combination of lengths is chosen
once and then repeated as often as the counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT = 3


class PackingPattern(NamedTuple):
    """A sequence layout: its `free` capacity, the number of `sequences` using it, and (length, count) `contents`."""

    free: int
    sequences: int
    contents: tuple[tuple[int, int], ...]


class SumIndex:
    """Tracks the remaining chunks and the sums that can be formed from one, two or three of their lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.left = np.zeros(capacity + 1, np.int64)
        # ways[n][s] is the number of ways to write s as a sum of n available lengths.
        self._ways = np.zeros((_MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.left[length] = count
        for length in np.flatnonzero(self.left):
            for n_terms in range(1, _MAX_COMPLEMENT + 1):
                self._ways[n_terms, length:] += self._ways[n_terms - 1, :-length]

    def complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield length combinations summing to `gap`: fewest terms first, then most balanced, to save short chunks."""
        for n_terms in range(_MAX_COMPLEMENT + 1):
            if self._ways[n_terms, gap]:
                yield from self._sums(gap, n_terms, 1)

    def take(self, lengths: Counter[int]) -> int:
        """Remove a combination as many times as the remaining chunks allow, and return that count."""
        repeats = min(
            int(self.left[length]) // required for length, required in lengths.items()
        )
        for length, required in lengths.items() if repeats else ():
            self.left[length] -= repeats * required
            if not self.left[length]:
                for n_terms in range(_MAX_COMPLEMENT, 0, -1):
                    self._ways[n_terms, length:] -= self._ways[n_terms - 1, :-length]
        return repeats

    def _sums(
        self, total: int, n_terms: int, min_length: int
    ) -> Iterator[tuple[int, ...]]:
        if n_terms < 2:
            yield (total,) * n_terms
            return
        shortest = np.arange(total // n_terms, min_length - 1, -1)
        for length in shortest[
            (self.left[shortest] > 0) & (self._ways[n_terms - 1, total - shortest] > 0)
        ].tolist():
            yield from (
                (length, *rest)
                for rest in self._sums(total - length, n_terms - 1, length)
            )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that cover exactly the chunks in `counts`. Lengths must be between 1 and the capacity.

    In descending order, each length is combined with others that fill a sequence exactly. The rest use best fit.
    """
    if not all(length is not None and 1 <= length <= capacity for length in counts):
        raise ValueError(f"The length of every piece must lie between 1 and {capacity}")
    index, patterns = SumIndex(counts, capacity), []
    for length in sorted(counts, reverse=True):
        for complement in index.complements(capacity - length):
            if not index.left[length]:
                break
            lengths = Counter((length, *complement))
            if repeats := index.take(lengths):
                patterns.append(PackingPattern(0, repeats, tuple(lengths.items())))
    return patterns + best_fit(
        {length: int(index.left[length]) for length in counts}, capacity
    )


def best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack with best-fit decreasing: each chunk goes into the fullest sequence that has room for it."""
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(patterns, (length,))
            best = (
                patterns.pop(best_idx)
                if best_idx < len(patterns)
                else PackingPattern(capacity, remaining, ())
            )
            per_sequence = min(best.free // length, remaining)
            n_sequences = min(best.sequences, remaining // per_sequence)
            insort(
                patterns,
                PackingPattern(
                    best.free - per_sequence * length,
                    n_sequences,
                    (*best.contents, (length, per_sequence)),
                ),
            )
            if best.contents and n_sequences < best.sequences:
                insort(patterns, best._replace(sequences=best.sequences - n_sequences))
            remaining -= n_sequences * per_sequence
    return patterns
