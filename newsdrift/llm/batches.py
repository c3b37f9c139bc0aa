"""Vectorized steps that tasks apply to Arrow batches of texts.

Many short sequences travel as one flat array with *offsets*: sequence `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The arrays derived from this much text stay in the processor's cache.
SLICE_BYTES = 2**19

NOT_WHITE_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# The scripts that put no spaces between words, as the body of a character class: Thai and Lao, Burmese, Khmer, the
# Japanese kana, and the Chinese characters. Each of their characters is taken for a word.
UNSPACED_SCRIPTS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003134f"

_HASH_BASE = 0x9E3779B97F4A7C15


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Consecutive ranges of rows with about `limit` bytes each. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose `column` holds about `limit` bytes."""
    for batch in batches:
        for rows in text_slices(batch[column], limit):
            yield batch[rows]


def release_memory() -> None:
    """Hand freed memory back to the system. Python processes outlive their tasks, and their allocators hoard it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of sequences with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The sequences as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(earlier: np.ndarray, later: np.ndarray | int) -> np.ndarray:
    """Combine two hashes so that their order matters."""
    return earlier * np.uint64(_HASH_BASE) + later


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts, each followed by one space, and their offsets. Null counts as empty."""
    spaced = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    offsets = lengths_to_offsets(pc.binary_length(spaced).to_numpy())
    return np.frombuffer(spaced.buffers()[2], np.uint8, offsets[-1]), offsets


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of `utf8_bytes`, and the offsets. `in_word` marks the byte values of words."""
    inside = in_word.take(data)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros_like(offsets)
    firsts = lengths_to_offsets(lengths)
    places = np.arange(firsts[-1]) - np.repeat(firsts[:-1], lengths)
    multipliers = mix64(np.arange(1, lengths.max() + 1, dtype=np.uint64))
    sums = np.add.reduceat(multipliers.take(places) * data[inside], firsts[:-1])
    return mix64(sums + lengths.astype(np.uint64)), np.searchsorted(starts, offsets)


def ngram_hashes(
    values: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of `size` consecutive values within a sequence, and the offsets."""
    count = max(len(values) - size + 1, 0)
    hashes = np.full(count, size, np.uint64)
    for step in range(size):
        hashes = combine_hashes(hashes, values[step : step + count])
    whole = np.ones(count, bool)
    crossing = (offsets[1:, None] - np.arange(1, size)).ravel()
    whole[crossing[(crossing >= 0) & (crossing < count)]] = False
    return mix64(hashes[whole]), lengths_to_offsets(
        np.maximum(np.diff(offsets) - size + 1, 0)
    )
