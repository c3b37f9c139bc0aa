"""Match idioms and other multi-word phrases, treating each as a single word with its own valence or kind."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    exists,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

_SPANS_TYPE = (
    "array<struct<start: int, end: int, word: string, valence: double, kind: string>>"
)


def index_idioms_by_token(idioms: DataFrame) -> DataFrame:
    """Index `(phrase, valence, kind)` rows into one row per `token`, with the `idioms` it starts, longest first."""
    tokens = split("phrase", " ")
    idiom = struct(
        size(tokens).alias("length"), tokens.alias("tokens"), "valence", "kind"
    )
    exploded_tokens = idioms.select(
        idiom.alias("idiom"), posexplode(tokens).alias("place", "token")
    )
    starting_idioms = collect_list(when(col("place") == 0, col("idiom")))
    return exploded_tokens.groupBy("token").agg(
        sort_array(starting_idioms, asc=False).alias("idioms")
    )


def merge_idiom_words(texts: DataFrame) -> DataFrame:
    """Merge the words of each idiom in `words` into a single word with the idiom's valence and kind.

    `words` is the output of `with_known_words` for a vocabulary with the `index_idioms_by_token` columns plus
    `valence` and `kind`. Overlaps resolve to the leftmost, then longest, match. Merged words lose their own valences
    and no longer act as negations, boosters or contrast words. An idiom takes one position, so later words shift left.
    """

    def find_longest_match(word: Column, index: Column) -> Column:
        def slice_words(idiom: Column) -> Column:
            return F.slice("words", index + 1, idiom["length"])

        def is_match(idiom: Column) -> Column:
            last_word = get("words", index + idiom["length"] - 1)
            is_contiguous = (last_word["position"] - word["position"]).eqNullSafe(
                idiom["length"] - 1
            )
            return is_contiguous & (slice_words(idiom)["token"] == idiom["tokens"])

        def to_span(idiom: Column) -> Column:
            start = word["position"]
            matched_text = array_join(slice_words(idiom)["word"], " ")
            return struct(
                start,
                start + idiom["length"],
                matched_text,
                idiom["valence"],
                idiom["kind"],
            )

        return get(transform(F.filter(word["idioms"], is_match), to_span), 0)

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        overlaps = get(acc, size(acc) - 1)["end"] > span["start"]
        return when(overlaps, acc).otherwise(array_append(acc, span))

    def apply_spans(word: Column) -> Column:
        def to_idiom_word(span: Column) -> Column:
            merged_word = word.withField("word", span["word"]).withField(
                "token", lit("")
            )
            return merged_word.withField("valence", span["valence"]).withField(
                "kind", span["kind"]
            )

        def shift_position(position: Column, span: Column) -> Column:
            return position - when(
                span["end"] <= word["position"], span["end"] - span["start"] - 1
            ).otherwise(0)

        starting_spans = F.filter(
            "_spans", lambda span: span["start"] == word["position"]
        )
        position = aggregate("_spans", word["position"], shift_position)
        return coalesce(
            get(transform(starting_spans, to_idiom_word), 0), word
        ).withField("position", position)

    def is_idiom_continuation(word: Column) -> Column:
        return exists(
            "_spans",
            lambda span: (span["start"] < word["position"])
            & (word["position"] < span["end"]),
        )

    def drop_idioms_field(words: Column | str) -> Column:
        return transform(words, lambda word: word.dropFields("idioms"))

    candidate_spans = array_compact(transform("words", find_longest_match)).cast(
        _SPANS_TYPE
    )
    spans = aggregate(candidate_spans, array().cast(_SPANS_TYPE), append_if_disjoint)
    filtered_words = drop_idioms_field(
        F.filter("words", lambda word: ~is_idiom_continuation(word))
    )
    # Merging rebuilds every word struct several times, so skip it for texts without idioms (the common case).
    words = when(size("_spans") > 0, transform(filtered_words, apply_spans)).otherwise(
        drop_idioms_field("words")
    )
    return texts.withColumn("_spans", spans).withColumn("words", words).drop("_spans")
