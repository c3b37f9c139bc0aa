"""Spark expressions for SimHash fingerprints (Charikar, 2002) of sliding windows and their Hamming distance index.

A window's fingerprint is the bitwise majority of its word hashes, so words are weighted by term frequency and a
small edit flips few bits. All 64 bit positions are counted in parallel using bit-sliced counters: plane `i` is a
long that holds bit `i` of each of the 64 counts.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    shiftleft,
    zeroifnull,
)

BLOCKS, _BLOCK_BITS = 4, 16
_WORDS_PER_STEP = 4


def window_fingerprints(df: DataFrame, sizes: list[int]) -> DataFrame:
    """Add `size` and `fingerprint` for each window of the given sizes that begins at `start` and fits within `hashes`.

    Counts are computed incrementally from those of the next smaller window.
    """
    with_counts, planes, boundaries = (
        df,
        [],
        sorted({*sizes, *range(0, max(sizes), _WORDS_PER_STEP)}),
    )
    for begin, end in zip(boundaries, boundaries[1:]):
        word_hashes = [
            zeroifnull(get("hashes", col("start") + offset))
            for offset in range(begin, end)
        ]
        plane_columns = {
            f"plane_{bit}": plane
            for bit, plane in enumerate(
                _add_to_bit_planes(planes, word_hashes, end.bit_length())
            )
        }
        with_counts, planes = with_counts.withColumns(plane_columns), [
            col(name) for name in plane_columns
        ]
        if end in sizes:
            with_counts = with_counts.withColumn(
                f"fingerprint_{end}", _bits_above_threshold(planes, end // 2)
            )
    fingerprints = posexplode(array(*(f"fingerprint_{size}" for size in sizes))).alias(
        "size", "fingerprint"
    )
    windows = with_counts.select(*df.columns, fingerprints).withColumn(
        "size", lit(sizes)[col("size")]
    )
    return windows.filter(col("start") + col("size") <= F.size("hashes"))


def hamming_blocks(windows: DataFrame) -> DataFrame:
    """Explode each `fingerprint` into one row per block. The `block` key packs the window size, block index and bits."""
    bits = expr(f"shiftright(fingerprint, number * {_BLOCK_BITS})").bitwiseAND(
        2**_BLOCK_BITS - 1
    )
    block_key = shiftleft(col("size") * BLOCKS + col("number"), _BLOCK_BITS) + bits
    return windows.withColumn("number", explode(lit(list(range(BLOCKS))))).withColumn(
        "block", block_key
    )


def block_flip_masks(radius: int) -> list[int]:
    """Return the XOR masks to index each block under, so that no fingerprint within the Hamming radius is missed.

    Such a fingerprint differs by at most `radius // BLOCKS` bits in some block (Norouzi, Punjani and Fleet, 2012).
    """
    flip_counts = range(radius // BLOCKS + 1)
    return [
        sum(1 << bit for bit in bits)
        for count in flip_counts
        for bits in combinations(range(_BLOCK_BITS), count)
    ]


def _add_to_bit_planes(
    planes: list[Column], word_hashes: list[Column], n_planes: int
) -> list[Column]:
    """Add word hashes to the bit planes. Adders reduce each plane's addends to one and propagate carries to the next."""
    result, addends = [], word_hashes
    for bit in range(n_planes):
        plane, *addends = planes[bit : bit + 1] + addends
        carries = []
        for left, right in zip(addends[::2], addends[1::2]):
            partial_sum = left.bitwiseXOR(right)
            carries.append(
                left.bitwiseAND(right).bitwiseOR(partial_sum.bitwiseAND(plane))
            )
            plane = plane.bitwiseXOR(partial_sum)
        if len(addends) % 2:
            carries.append(plane.bitwiseAND(addends[-1]))
            plane = plane.bitwiseXOR(addends[-1])
        result.append(plane)
        addends = carries
    return result


def _bits_above_threshold(planes: list[Column], threshold: int) -> Column:
    """Return a mask of the bits whose count exceeds the threshold, comparing from the least significant plane up."""
    mask = lit(0).cast("long")
    for bit, plane in enumerate(planes):
        mask = mask.bitwiseAND(plane) if threshold >> bit & 1 else mask.bitwiseOR(plane)
    return mask
