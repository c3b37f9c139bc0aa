"""Whole-word phrase matching whose cost does not grow with the number of phrases.

A phrase matches where it occurs literally with a word boundary at both ends. A boundary has a letter, number
or underscore on exactly one side. Matches may overlap.
"""

import re
from collections.abc import Callable
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    lit,
    pmod,
    posexplode_outer,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from newsdrift.operators.dictionaries import (
    attach_joined_hits,
    collect_if_broadcastable,
)

# Number of hash buckets for each phrase's first word. Bounds the size of the only broadcast in the join plan.
_SLOTS = 2**21

# Both plans use Python's \w for word characters, because Java's character classes follow a different Unicode version.
_WORD_CHARACTER = re.compile(r"\w")
SEGMENT_PATTERN = re.compile(r"\w+|\W+")
# The start or end of a text is a boundary only next to a word, so skip leading and trailing non-word characters.
INNER_SEGMENT_PATTERN = re.compile(r"\w+|\b\W++\b")


def with_phrase_hits(
    df: DataFrame, dictionary: DataFrame, **texts: Column
) -> DataFrame:
    """For each of `texts`, add a column of the dictionary rows whose `phrase` it contains, in ascending order.

    Dictionary rows must be distinct and phrases must be non-empty.
    """
    entries = collect_if_broadcastable(dictionary)
    if entries is None:
        for name, text in texts.items():
            df = attach_joined_hits(df, name, text, partial(_join_spans, dictionary))
        return df
    search_udf = _automaton_search(dictionary, entries)
    return df.withColumns({name: search_udf(text) for name, text in texts.items()})


def split_segments(column: str, pattern: re.Pattern) -> Column:
    """Tokenize a text column into the segments matching `pattern`. Null yields an empty array."""

    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [pattern.findall(text or "") for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    return arrow_udf(tokenize, "array<string>")(column)


def _join_spans(dictionary: DataFrame, texts: DataFrame) -> DataFrame:
    """Join phrases to candidate text spans with the same first segment and segment count.

    Texts and phrases are split at every word boundary, so a match is a sequence of whole segments. Using the full
    span as the join key keeps a common first word such as 'the' from pairing every text with every such phrase.
    """

    def hash_bucket(segment: Column | str) -> Column:
        return pmod(xxhash64(segment), lit(_SLOTS))

    phrases = dictionary.select(
        split_segments("phrase", SEGMENT_PATTERN).alias("pieces")
    )
    lengths_by_bucket = phrases.groupBy(
        hash_bucket(get("pieces", 0)).alias("slot")
    ).agg(collect_set(size("pieces")).alias("lengths"))
    spans = (
        texts.select(
            "key", split_segments("text", INNER_SEGMENT_PATTERN).alias("pieces")
        )
        .select("*", posexplode_outer("pieces").alias("position", "piece"))
        .join(broadcast(lengths_by_bucket), hash_bucket("piece") == col("slot"))
        .withColumn("length", explode("lengths"))
        .select(
            "key",
            concat_ws("", F.slice("pieces", col("position") + 1, "length")).alias(
                "phrase"
            ),
        )
    )
    return spans.join(dictionary, "phrase").select(
        "key", struct(*dictionary.columns).alias("hit")
    )


def _automaton_search(
    dictionary: DataFrame, entries: pa.StructArray
) -> Callable[[Column], Column]:
    index = _build_automaton(entries.field("phrase").to_pylist()), entries
    broadcast_index = dictionary.sparkSession.sparkContext.broadcast(index)

    def find_phrases(texts: pa.Array) -> pa.Array:
        automaton, dictionary_entries = broadcast_index.value
        match_indices, offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            if text and len(dictionary_entries):
                match_indices += _matching_entries(automaton, text)
            offsets.append(len(match_indices))
        return pa.ListArray.from_arrays(
            offsets, dictionary_entries.take(pa.array(match_indices, pa.int32()))
        )

    return arrow_udf(find_phrases, ArrayType(dictionary.schema.toNullable()))


def _build_automaton(phrases: list[str]) -> ahocorasick.Automaton:
    indices_by_phrase = {}
    for entry_index, phrase in enumerate(phrases):
        indices_by_phrase.setdefault(phrase, []).append(entry_index)
    automaton = ahocorasick.Automaton()
    for phrase, entry_indices in indices_by_phrase.items():
        automaton.add_word(
            phrase,
            (
                len(phrase),
                _is_word_character(phrase[0]),
                _is_word_character(phrase[-1]),
                entry_indices,
            ),
        )
    automaton.make_automaton()
    return automaton


def _matching_entries(automaton: ahocorasick.Automaton, text: str) -> list[int]:
    padded, match_indices = f" {text} ", set()
    for end, (length, starts_in_word, ends_in_word, entry_indices) in automaton.iter(
        text
    ):
        if (
            _is_word_character(padded[end + 1 - length]) != starts_in_word
            and _is_word_character(padded[end + 2]) != ends_in_word
        ):
            match_indices.update(entry_indices)
    return sorted(match_indices)


def _is_word_character(character: str) -> bool:
    return _WORD_CHARACTER.match(character) is not None
