"""Banded alignment of two hash sequences."""

import math

import numpy as np

_NARROWEST_BAND = 64
_ROWS_PER_BLOCK = 1024
# Prevents floating-point error from rejecting a similarity that is exactly at the threshold.
TOLERANCE = 1e-9


def is_aligned(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether `m / (len(left) + len(right) - m)` meets the threshold, where `m` is the LCS length.

    A qualifying alignment skips few elements, so it stays near the diagonal. A narrow band is enough for most
    pairs; otherwise it is widened until it covers every alignment that could meet the threshold.
    """
    min_matches = math.ceil(
        threshold / (1 + threshold) * (len(left) + len(right)) - TOLERANCE
    )
    max_band = min(len(left), len(right)) - min_matches
    if max_band < 0 or _multiset_overlap(left, right) < min_matches:
        return False
    band = min(_NARROWEST_BAND, max_band)
    while banded_lcs_length(left, right, band) < min_matches:
        if band == max_band:
            return False
        band = min(band * 8, max_band)
    return True


def may_align(
    values: np.ndarray,
    offsets: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Prefilter sequence pairs, given by index. The returned mask includes every pair that `is_aligned` accepts.

    An alignment that meets the threshold skips few elements on either side. An element can therefore match only if
    the other sequence has the same value within a bounded distance, and a pair needs enough such elements to pass.
    """
    distinct, codes = np.unique(values, return_inverse=True)
    lengths = np.diff(offsets)
    sentinel = 2 * len(values)
    first_pos = np.full(len(distinct), sentinel)
    last_pos = np.full(len(distinct), -sentinel)
    mask = np.zeros(len(left_indices), bool)
    for left in np.unique(left_indices):
        left_codes = codes[offsets[left] : offsets[left + 1]]
        pairs = np.flatnonzero(left_indices == left)
        np.minimum.at(first_pos, left_codes, np.arange(len(left_codes)))
        np.maximum.at(last_pos, left_codes, np.arange(len(left_codes)))
        right_lens = lengths[right_indices[pairs]]
        min_matches = np.ceil(
            threshold / (1 + threshold) * (len(left_codes) + right_lens) - TOLERANCE
        ).astype(np.int64)
        pair_idx = np.repeat(np.arange(len(pairs)), right_lens)
        pos = np.arange(len(pair_idx)) - (np.cumsum(right_lens) - right_lens)[pair_idx]
        right_codes = codes[offsets[right_indices[pairs]][pair_idx] + pos]
        min_pos = pos - (right_lens - min_matches)[pair_idx]
        max_pos = pos + (len(left_codes) - min_matches)[pair_idx]
        in_band = (first_pos[right_codes] <= max_pos) & (
            last_pos[right_codes] >= min_pos
        )
        mask[pairs] = (
            np.bincount(pair_idx[in_band], minlength=len(pairs)) >= min_matches
        )
        first_pos[left_codes], last_pos[left_codes] = sentinel, -sentinel
    return mask


def banded_lcs_length(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Return a lower bound on the longest common subsequence (LCS) length.

    The result is at least the length of any common subsequence that skips at most `band` elements of the shorter
    sequence. Uses the bit-parallel algorithm of Crochemore, Iliopoulos, Pinzon and Reid (2001): one integer encodes
    the band of a DP table row, with a zero bit wherever the value increases. The band shifts after each block of rows.
    """
    rows, columns = sorted((left, right), key=len)
    upper_band = len(columns) - len(rows) + band
    prefix_matches = increment_bits = window_start = 0
    for block_start in range(0, len(rows), _ROWS_PER_BLOCK):
        block = rows[block_start : block_start + _ROWS_PER_BLOCK].tolist()
        shift = max(block_start - band, 0) - window_start
        prefix_matches += (increment_bits & ((1 << shift) - 1)).bit_count()
        window_start += shift
        window = columns[window_start : block_start + len(block) + upper_band].tolist()
        match_masks = dict.fromkeys(block, 0)
        for position, value in enumerate(window):
            if value in match_masks:
                match_masks[value] |= 1 << position
        window_mask = (1 << len(window)) - 1
        row = window_mask ^ (increment_bits >> shift)
        for value in block:
            if matched := row & match_masks[value]:
                row = ((row + matched) | (row - matched)) & window_mask
        increment_bits = window_mask ^ row
    return prefix_matches + increment_bits.bit_count()


def _multiset_overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the multiset intersection, an upper bound on the matches in any alignment."""
    left, right = np.sort(left), np.sort(right)
    occurrence = np.arange(len(left)) - left.searchsorted(left)
    return np.count_nonzero(
        occurrence < right.searchsorted(left, "right") - right.searchsorted(left)
    )
