"""Context-aware sentiment scoring using the VADER rules (Hutto and Gilbert, ICWSM 2014).

Only words used by a rule or the lexicon are kept, along with their positions. Each lexicon word is exploded into a row
with its preceding words, the rules are applied as column expressions, and the results are summed per article.
"""

from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    explode_outer,
    get,
    least,
    lit,
    octet_length,
    replace,
    signum,
    transform,
    when,
)

from newsdrift.functions.aggregates import total
from newsdrift.functions.scores import score_of
from newsdrift.functions.text import SPACE, describe_emoji
from newsdrift.operators.idioms import merge_idiom_words, index_idioms_by_token
from newsdrift.operators.merge import union_by_name
from newsdrift.operators.sentiment import filter_scorable_articles, scoring_text
from newsdrift.operators.word_search import with_known_words

# Published VADER rule weights.
BOOST = 0.293
CAPITALS_BOOST = 0.733
NEGATION_FACTOR = -0.74
NEVER_SO_FACTOR = 1.25
WEIGHT_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
PER_EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
PER_QUESTION, MANY_QUESTIONS = 0.18, 0.96

# Published VADER idiom valences and two-word modifiers.
PUBLISHED_IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}
DAMPENING_PHRASES = ["just enough", "kind of", "sort of"]

# Words used by the negation special cases, and the substring that marks any word as a negation.
SPECIAL_WORDS = [
    "at",
    "doubt",
    "least",
    "never",
    "no",
    "nor",
    "or",
    "so",
    "this",
    "very",
    "without",
]
CONTRACTED_NOT = "n't"

BOOSTER = "booster"
DAMPENER = "dampener"
NEGATION = "negation"

_UPPER_CASE = r"\A(?=.*\p{IsUppercase})\P{IsLowercase}+\z"
_WORD_NOT_UPPER_CASE = (
    rf"\p{{IsLowercase}}|(?<![^{SPACE}])[^{SPACE}\p{{IsUppercase}}]++(?![^{SPACE}])"
)


def score_with_rules(
    articles: DataFrame, lexicon: DataFrame, rule_words: DataFrame
) -> DataFrame:
    """Compute `sentiment` per scorable article using the negation, booster, all-caps, 'but' and punctuation rules."""
    texts = _match_vocabulary(
        articles, scoring_text(), _build_vocabulary(lexicon, rule_words, ["but"])
    )
    words = _explode_lexicon_words(texts).withColumn(
        "value", _apply_caps_emphasis(col("word.valence"))
    )
    for distance, weight in WEIGHT_BY_DISTANCE.items():
        preceding = _preceding_word(distance)
        boosted = _increase_magnitude(
            col("value"), _booster_sign(preceding) * BOOST * weight
        )
        factor = when(preceding["kind"] == NEGATION, NEGATION_FACTOR).otherwise(1)
        words = words.withColumn(
            "value", _adjust_unless_in_lexicon(preceding, boosted * factor)
        )
    return _score_articles(words)


def score_with_all_rules(
    articles: DataFrame,
    lexicon: DataFrame,
    rule_words: DataFrame,
    emoji: DataFrame | None = None,
    idioms: DataFrame | None = None,
) -> DataFrame:
    """Compute `sentiment` like `score_with_rules`, adding the remaining VADER rules.

    Emoji are replaced with their descriptions. All-caps boosters get extra weight. 'no', 'least' and any word with n't
    are negations, but 'at least', 'very least' and 'without doubt' are not; 'never so' and 'never this' intensify.
    Every rule treats an idiom as a single word whose valence overrides the lexicon, and a phrase like 'sort of' as a
    single dampener. `emoji` defaults to the Unicode names and `idioms` to the published idioms.
    """
    if idioms is None:
        default_idioms = pa.table(
            {
                "phrase": list(PUBLISHED_IDIOMS),
                "valence": list(PUBLISHED_IDIOMS.values()),
            }
        )
        idioms = articles.sparkSession.createDataFrame(default_idioms)
    dampeners = pa.table(
        {"phrase": DAMPENING_PHRASES, "kind": [DAMPENER] * len(DAMPENING_PHRASES)}
    )
    phrases = index_idioms_by_token(
        union_by_name(idioms, articles.sparkSession.createDataFrame(dampeners))
    )
    builtin_tokens = ["but", CONTRACTED_NOT, *SPECIAL_WORDS]
    vocabulary = _build_vocabulary(lexicon, rule_words, builtin_tokens).join(
        phrases, "token", "full"
    )
    kind = coalesce("kind", when(col("token").contains(CONTRACTED_NOT), NEGATION))
    # Each symbol is a single code point, so the emoji table is bounded and safe to collect.
    text = describe_emoji(
        scoring_text(), emoji and dict(emoji.select("symbol", "description").collect())
    )
    words = _explode_lexicon_words(
        merge_idiom_words(
            _match_vocabulary(
                articles, text, vocabulary.withColumn("kind", kind), CONTRACTED_NOT
            )
        )
    )

    value = col("value")
    follows_no = (
        _preceding_word_in(1, "no")
        | _preceding_word_in(2, "no")
        | (_preceding_word_in(3, "no") & _preceding_word_in(1, "or", "nor"))
    )
    base_valence = col("word.valence") * when(follows_no, NEGATION_FACTOR).otherwise(1)
    words = words.withColumn("value", base_valence).withColumn(
        "value", _apply_caps_emphasis(value)
    )

    for distance, weight in WEIGHT_BY_DISTANCE.items():
        preceding = _preceding_word(distance)
        boost = BOOST + when(_has_caps_emphasis(preceding), CAPITALS_BOOST).otherwise(0)
        boosted = _increase_magnitude(value, _booster_sign(preceding) * boost * weight)
        words = words.withColumn(
            "value",
            _adjust_unless_in_lexicon(preceding, boosted * _negation_factor(distance)),
        )

    follows_least = (
        _preceding_word_in(1, "least")
        & _preceding_word(1)["valence"].isNull()
        & ~_preceding_word_in(2, "at", "very")
    )
    return _score_articles(
        words.withColumn(
            "value", value * when(follows_least, NEGATION_FACTOR).otherwise(1)
        )
    )


def _build_vocabulary(
    lexicon: DataFrame, rule_words: DataFrame, builtin_tokens: list[str]
) -> DataFrame:
    """Combine the lexicon, rule words and built-in tokens into one row per `token`, with its `valence` and `kind`."""
    builtin_df = lexicon.sparkSession.createDataFrame(
        pa.table({"token": builtin_tokens})
    )
    tokens = union_by_name(
        lexicon, rule_words.withColumnRenamed("word", "token"), builtin_df
    )
    return tokens.groupBy("token").agg(
        F.max("valence").alias("valence"), F.max("kind").alias("kind")
    )


def _match_vocabulary(
    articles: DataFrame, text: Column, vocabulary: DataFrame, infix: str | None = None
) -> DataFrame:
    texts = filter_scorable_articles(articles).select("article_id", text.alias("text"))
    return with_known_words(texts, col("text"), vocabulary, infix)


def _explode_lexicon_words(texts: DataFrame) -> DataFrame:
    """Explode to one row per scored `word`, with its preceding words. Articles with none get a null `word`."""

    def index_if_scored(word: Column, index: Column) -> Column:
        return when(word["valence"].isNotNull() & (_booster_sign(word) == 0), index)

    def find_preceding_word(distance: int) -> Column:
        # The array omits out-of-vocabulary words, so the target is at most `distance` elements back.
        candidates = [
            get("words", col("index") - offset) for offset in range(1, distance + 1)
        ]
        return coalesce(
            *(
                when(word["position"] == col("word.position") - distance, word)
                for word in candidates
            )
        )

    first_but = get("words", array_position("words.token", "but").cast("int") - 1)
    article_columns = {
        "mixed_case": col("text").rlike(_WORD_NOT_UPPER_CASE),
        "but_position": first_but["position"],
        "punctuation": _punctuation_emphasis(col("text")),
    }
    return (
        texts.withColumns(article_columns)
        .withColumn(
            "index", explode_outer(array_compact(transform("words", index_if_scored)))
        )
        .withColumn("word", get("words", "index"))
        .withColumns(
            {
                f"before_{distance}": find_preceding_word(distance)
                for distance in WEIGHT_BY_DISTANCE
            }
        )
    )


def _score_articles(words: DataFrame) -> DataFrame:
    position = col("word.position")
    but_position = col("but_position")
    contrast_weight = (
        when(position < but_position, BEFORE_BUT)
        .when(position > but_position, AFTER_BUT)
        .otherwise(1)
    )
    # Round so that values that cancel out leave no floating-point error to trigger punctuation emphasis.
    valence_sum = F.round(total(col("value") * contrast_weight), 10)
    return (
        words.groupBy("article_id", "punctuation")
        .agg(valence_sum.alias("sum"))
        .select(
            "article_id",
            score_of(_increase_magnitude(col("sum"), col("punctuation"))).alias(
                "sentiment"
            ),
        )
    )


def _punctuation_emphasis(text: Column) -> Column:
    n_exclamations, n_questions = (
        octet_length(text) - octet_length(replace(text, lit(mark))) for mark in "!?"
    )
    question_boost = (
        when(n_questions > 3, MANY_QUESTIONS)
        .when(n_questions > 1, n_questions * PER_QUESTION)
        .otherwise(0)
    )
    return (
        least(n_exclamations, lit(MAX_EXCLAMATIONS)) * PER_EXCLAMATION + question_boost
    )


def _negation_factor(distance: int) -> Column:
    """Return the valence multiplier from the word `distance` positions back, given the intervening words."""

    def has_intervening(*tokens: str) -> Column:
        return reduce(
            or_,
            (_preceding_word_in(offset, *tokens) for offset in range(1, distance)),
            lit(False),
        )

    return (
        when(
            _preceding_word_in(distance, "never") & has_intervening("so", "this"),
            NEVER_SO_FACTOR,
        )
        .when(_preceding_word_in(distance, "without") & has_intervening("doubt"), 1)
        .when(_preceding_word(distance)["kind"] == NEGATION, NEGATION_FACTOR)
        .otherwise(1)
    )


def _preceding_word_in(distance: int, *tokens: str) -> Column:
    """Check whether the word `distance` positions back is one of `tokens`."""
    return coalesce(_preceding_word(distance)["token"].isin(*tokens), lit(False))


def _preceding_word(distance: int) -> Column:
    return col(f"before_{distance}")


def _booster_sign(word: Column) -> Column:
    return (
        when(word["kind"] == BOOSTER, 1).when(word["kind"] == DAMPENER, -1).otherwise(0)
    )


def _has_caps_emphasis(word: Column) -> Column:
    return col("mixed_case") & word["word"].rlike(_UPPER_CASE)


def _apply_caps_emphasis(value: Column) -> Column:
    return _increase_magnitude(
        value, when(_has_caps_emphasis(col("word")), CAPITALS_BOOST).otherwise(0)
    )


def _adjust_unless_in_lexicon(preceding: Column, adjusted_value: Column) -> Column:
    return when(preceding["valence"].isNull(), adjusted_value).otherwise(col("value"))


def _increase_magnitude(value: Column, amount: Column) -> Column:
    """Move `value` away from zero by `amount`, leaving zero unchanged."""
    return value + signum(value) * amount
