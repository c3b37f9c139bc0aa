"""Tokenize text and look up its words in a vocabulary.

Text is split on whitespace, and leading and trailing ASCII punctuation is stripped from each word. Stripping is
skipped if it would leave fewer than three characters, which preserves emoticons. Words are lowercased before
being matched against `token`.
"""

import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    btrim,
    col,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from newsdrift.functions.text import SPACE
from newsdrift.operators.dictionaries import (
    attach_joined_hits,
    collect_if_broadcastable,
)
from newsdrift.schemas import DOUBLE, INT, STRING, build_schema

MIN_STRIPPED_LENGTH = 3


def with_known_words(
    df: DataFrame, text: Column, vocabulary: DataFrame, infix: str | None = None
) -> DataFrame:
    """Add `words`: an array with the `position`, original `word` and vocabulary columns of each matched word.

    Matches are in text order, and positions also count unmatched words. Tokens must be unique. The `infix` token
    is the fallback match for any out-of-vocabulary word that contains it.
    """
    entries = collect_if_broadcastable(vocabulary)
    if entries is None:
        return attach_joined_hits(
            df, "words", text, partial(_join_words, vocabulary, infix=infix)
        )
    broadcast_entries = df.sparkSession.sparkContext.broadcast(entries)
    word_type = build_schema(
        build_schema(position=INT, word=STRING), vocabulary.schema.toNullable()
    )

    def find_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hits in _search_batches(batches, broadcast_entries.value, infix):
            fields = [
                hits.position,
                hits.word,
                *broadcast_entries.value.take(hits.entry_no).flatten(),
            ]
            offsets = np.searchsorted(hits.text_no, np.arange(hits.n_texts + 1))
            yield pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, word_type.names)
            )

    return df.withColumn("words", arrow_udf(find_words, ArrayType(word_type))(text))


def with_valence_sum(df: DataFrame, text: Column, lexicon: DataFrame) -> DataFrame:
    """Add `valence_sum`: the total `valence` of all words that match a lexicon token."""
    entries = collect_if_broadcastable(lexicon)
    if entries is None:
        with_words = attach_joined_hits(
            df, "_words", text, partial(_join_words, lexicon)
        )
        valence_sum = aggregate(
            "_words.valence", lit(0.0), lambda acc, valence: acc + valence
        )
        return with_words.select(*df.columns, valence_sum.alias("valence_sum"))
    broadcast_entries = df.sparkSession.sparkContext.broadcast(entries)

    def sum_valences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        valences = broadcast_entries.value.field("valence").to_numpy()
        for hits in _search_batches(batches, broadcast_entries.value):
            yield pa.array(
                np.bincount(hits.text_no, valences[hits.entry_no], hits.n_texts),
                pa.float64(),
            )

    return df.withColumn("valence_sum", arrow_udf(sum_valences, DOUBLE)(text))


def _join_words(
    vocabulary: DataFrame, texts: DataFrame, infix: str | None = None
) -> DataFrame:
    raw_words = regexp_extract_all("text", lit(f"[^{SPACE}]+"), 0)
    stripped = btrim("piece", lit(string.punctuation))
    words = (
        texts.select("key", posexplode(raw_words).alias("position", "piece"))
        .withColumn(
            "word",
            when(length(stripped) >= MIN_STRIPPED_LENGTH, stripped).otherwise(
                col("piece")
            ),
        )
        .withColumn("token", lower("word"))
    )
    if infix:
        unmatched = words.filter(col("token").contains(infix)).join(
            vocabulary, "token", "left_anti"
        )
        words = words.unionByName(unmatched.withColumn("token", lit(infix)))
    return words.join(vocabulary, "token").select(
        "key", struct("position", "word", *vocabulary.columns).alias("hit")
    )


class _Hits(NamedTuple):
    """Vocabulary matches for a batch of `n_texts` texts, stored as parallel arrays."""

    n_texts: int
    text_no: np.ndarray
    position: np.ndarray
    word: pa.Array
    entry_no: np.ndarray


def _search_batches(
    batches: Iterator[pa.Array], entries: pa.StructArray, infix: str | None = None
) -> Iterator[_Hits]:
    """Yield the matches for each batch. Arrow tokenizes, so Python handles each distinct word only once per batch."""
    token_to_index = {
        token: index
        for index, token in enumerate(entries.field("token").to_pylist())
        if token
    }

    def get_entry_index(token: str) -> int:
        return token_to_index.get(
            token, token_to_index[infix] if infix and infix in token else -1
        )

    for texts in batches:
        tokenized = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(texts.fill_null(""))
        )
        encoded = tokenized.flatten().dictionary_encode()
        words = [
            _strip_punctuation(raw_word)
            for raw_word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        entry_indices = np.array(
            [get_entry_index(word.lower()) for word in words], np.int32
        )

        word_indices = encoded.indices.to_numpy()
        offsets = tokenized.offsets.to_numpy()
        match_indices = np.flatnonzero(entry_indices[word_indices] >= 0)
        text_indices = np.searchsorted(offsets, match_indices, side="right") - 1
        yield _Hits(
            n_texts=len(texts),
            text_no=text_indices,
            position=(match_indices - offsets[text_indices]).astype(np.int32),
            word=pa.array(words, pa.string()).take(word_indices[match_indices]),
            entry_no=entry_indices[word_indices[match_indices]],
        )


def _strip_punctuation(raw_word: str) -> str:
    stripped = raw_word.strip(string.punctuation)
    return stripped if len(stripped) >= MIN_STRIPPED_LENGTH else raw_word
