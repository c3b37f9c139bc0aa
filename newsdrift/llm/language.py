"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and are interleaved,
with one bit per language in each cell, so ANDing an n-gram's three cells gives a bitmask of the matching languages.
A text is assigned the language with the most hits, after correcting for each filter's false positive rate.

N-grams are extracted from lowercased text, with each run of non-letters replaced by a single space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_or, broadcast, col, desc

from newsdrift.llm.batches import (
    lengths_to_offsets,
    sequence_indices,
    ngram_hashes,
    split_batches,
    text_slices,
)
from newsdrift.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_HASHES = 3
_CELLS_PER_GRAM = 16
_MIN_CELLS = 2**21
_WORD_BITS = 64
_COUNTING_BYTES = 2**21
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Per-language Bloom filters and false positive rates. Language `i` uses bit `i % 8` of `planes[i // 8]` cells."""

    languages: list[str]
    sizes: tuple[int, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred` and `score`, the fraction of the full text's n-grams matching that language.

        Ties go to the language with more training text. Returns `und` with a score of 0 if the text is null or has
        no letters, or if the model has no languages.
        """

        @arrow_udf("lang_pred string, score double")
        def identify_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._identify(texts[row_slice]) for row_slice in text_slices(texts)]
            )

        return identify_texts(text)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of matching n-grams for each text and language, corrected for false positives.

        Texts with no letters get NaN.
        """
        code_points, offsets = _letter_code_points(texts)
        hits = np.zeros((len(texts), 8 * len(self.planes)))
        totals = np.zeros(len(texts))
        for size in self.sizes:
            ngrams, ngram_offsets = ngram_hashes(code_points, offsets, size)
            bin_offsets, cells = sequence_indices(ngram_offsets) * 256, _bloom_indices(
                ngrams, self.planes.shape[1]
            )
            totals += np.diff(ngram_offsets)
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(cell) for cell in cells])
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, 8 * plane_idx : 8 * plane_idx + 8] += (
                    mask_counts @ _BITS_OF_BYTE
                )
        hit_rates = (
            hits[:, : len(self.languages)]
            / np.where(np.diff(offsets) > 0, totals.clip(1), np.nan)[:, None]
        )
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        scores = np.c_[
            np.full(len(texts), -np.inf),
            np.nan_to_num(self.shares(texts).clip(0, 1), nan=-np.inf),
        ]
        labels = pa.array([UNDETERMINED, *self.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.max(axis=1).clip(0))], ["lang_pred", "score"]
        )


def fit_language_filters(
    docs: DataFrame,
    sizes: tuple[int, ...] = (2, 3, 5),
    min_ratio: float = 0.25,
    max_bytes: int = 64 * 2**20,
) -> LanguageFilters:
    """Fit the filters on the full `text` of every row with a `lang` and at least one letter, including duplicates.

    An n-gram, however rare, is characteristic of a language if it is at least `min_ratio` times as frequent there as
    in any other. Presence alone is not enough: in a large corpus, quotations and label noise put every common n-gram
    in every language. The filters scale with the number of characteristic n-grams, up to `max_bytes` in total. Beyond
    that their false positive rate rises, which scoring corrects for. Other columns are ignored, and empty input gives
    a model with no languages. Raises ValueError for more than `MAX_LANGUAGES` languages.
    """
    counts = materialize(_count_ngrams(docs.select("lang", "text").dropna(), sizes))
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    totals = totals.orderBy(desc("total"), "lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    languages = totals["lang"].to_pylist()
    rate = col("count") / col("total")
    lang_lookup = docs.sparkSession.createDataFrame(
        totals.append_column("number", [np.arange(len(languages))])
    )
    rates = counts.join(broadcast(lang_lookup), "lang").select(
        "number", "gram", rate.alias("rate")
    )
    ngrams = rates.withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
    ngrams = materialize(
        ngrams.filter(col("rate") >= min_ratio * col("highest")).select(
            "number", "gram"
        )
    )

    n_planes = -(-len(languages) // 8)
    max_ngrams = ngrams.groupBy("number").count().agg(F.max("count")).first()[0] or 0
    n_cells = min(
        max(_CELLS_PER_GRAM * max_ngrams, _MIN_CELLS), max_bytes // max(n_planes, 1)
    )
    planes = _build_bloom_planes(
        ngrams, n_planes, max(2 ** (n_cells.bit_length() - 1), _WORD_BITS)
    )
    fill_ratios = np.array(
        [
            (planes[lang_idx // 8] >> lang_idx % 8 & 1).mean()
            for lang_idx in range(len(languages))
        ]
    )
    return LanguageFilters(languages, sizes, planes, fill_ratios**_HASHES)


def _build_bloom_planes(ngrams: DataFrame, n_planes: int, n_cells: int) -> np.ndarray:
    """Build the planes by ORing n-gram bitmasks per 64-bit word. The planes' size bounds the rows collected."""

    def to_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plane_indices, bit_indices = np.divmod(batch["number"].to_numpy(), 8)
            for cells in _bloom_indices(
                batch["gram"].to_numpy().view(np.uint64), n_cells
            ):
                word_indices, shifts = np.divmod(
                    (plane_indices * n_cells + cells) * 8 + bit_indices, _WORD_BITS
                )
                yield pa.record_batch({"word": word_indices, "bits": 1 << shifts})

    words = (
        ngrams.mapInArrow(to_bitmasks, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    words = words.toArrow()
    planes = np.zeros((n_planes, n_cells), np.uint8)
    planes.reshape(-1).view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()
    return planes


def _letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the space-padded words and per-text offsets. Texts with no letters yield none."""
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(list(map(len, padded)))
    alphabet = np.arange(codes.max() + 1, dtype="<u4")
    is_letter = np.char.isalpha(alphabet.view("<U1")).take(codes)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    return np.where(is_letter, codes, ord(" "))[keep_mask].astype(
        np.uint64
    ), lengths_to_offsets(lengths)


def _bloom_indices(hashes: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Compute cell indices by double hashing (Kirsch and Mitzenmacher, 2006). `n_cells` must be a power of two."""
    base = hashes.view(np.int64)
    step = (hashes >> 32).view(np.int64) | 1
    return [
        cells & (n_cells - 1)
        for cells in accumulate([step] * (_HASHES - 1), initial=base)
    ]


def _count_ngrams(labeled_docs: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for chunk in split_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))], _COUNTING_BYTES
                ):
                    code_points, offsets = _letter_code_points(chunk["text"])
                    for size in sizes:
                        ngrams, counts = np.unique(
                            ngram_hashes(code_points, offsets, size)[0],
                            return_counts=True,
                        )
                        columns = {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams.view(np.int64),
                            "count": counts,
                        }
                        yield pa.record_batch(columns)

    counts = labeled_docs.mapInArrow(
        count_partition, "lang string, gram long, count long"
    )
    return counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
