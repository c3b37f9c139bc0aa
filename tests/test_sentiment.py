"""Tests for lexicon lookup (broadcast and join strategies) and each sentiment context rule."""

import math
import random
import string
from functools import partial

import pytest
from pyspark.sql.functions import col

from newsdrift.operators.sentiment_rules import (
    PUBLISHED_IDIOMS,
    score_with_all_rules,
    score_with_rules,
)
from newsdrift.operators.word_search import with_known_words, with_valence_sum
from newsdrift.queries.sentiment import (
    opinion_sentiment,
    sentiment_full_rule_set,
    sentiment_with_rules,
)
from newsdrift.queries.views import load_tables
from newsdrift.schemas import (
    ARTICLES,
    EMOJI,
    IDIOMS,
    INT,
    LEXICON,
    RULE_WORDS,
    STRING,
    build_schema,
)
from tests import odd_tables
from tests.support import (
    make_article,
    make_dataframe,
    get_test_data_dir,
    collect_as_map,
)

RULE_WORD_KINDS = {
    "good": 2,
    "bad": -2,
    "no": -1,
    "kind": 2.5,
    "death": -3,
    "die": -3,
    "sharply": -1,
    "rocket": 1,
}
KINDS = {"very": "booster", "sharply": "booster", "mildly": "dampener"}
KINDS |= dict.fromkeys(["not", "never", "without"], "negation")

# Input sentences mapped to their expected valence sums, before normalization.
BASIC_RULE_CASES = {
    "": 0,
    "good": 2,
    "GOOD": 2,
    "GOOD year": 2.733,
    "GOOD 42": 2.733,
    "very bad": -2.293,
    "mildly a good": 2 - 0.293 * 0.95,
    "very a b good": 2 + 0.293 * 0.9,
    "very a b c good": 2,
    "not very good": 2.293 * -0.74,
    "very not good": 2 * -0.74 - 0.293 * 0.95,
    "sharply good": 2,
    "good but bad but good": 1 - 3 + 3,
    "good!!!!!!": 2 + 4 * 0.292,
    "bad?": -2,
    "bad???": -2.54,
    "bad????": -2.96,
    "good bad!": 0,
}
EXTENDED_RULE_CASES = {
    "VERY good": 2 + 0.293 + 0.733,
    "didn't look good": 2 * -0.74,
    "mayn't've looked good": 2 * -0.74,
    "didn’t look good": 2,
    "no": -1,
    "no good": -1 + 2 * -0.74,
    "no cheap or good": -1 + 2 * -0.74,
    "least good": 2 * -0.74,
    "at least good": 2,
    "never so good": 2.5,
    "never good": 2 * -0.74,
    "without doubt good": 2,
    "kind of good": 2 - 0.293,
    "sort of a bad": -2 + 0.293 * 0.95,
    "not sort of a bad": (-2 + 0.293 * 0.95) * -0.74,
    "KIND OF good": 2 - 1.026,
    "KIND of good": 2 - 0.293,
    "the kiss of death": -1.5,
    "to die for": 3,
    "to die": -3,
    "up🚀🚀": 2,
}


def assert_scores(spark, score_fn, valence_sums: dict[str, float]) -> None:
    articles = make_dataframe(
        spark,
        ARTICLES,
        [make_article(i, title=title) for i, title in enumerate(valence_sums)],
    )
    lexicon = make_dataframe(
        spark,
        LEXICON,
        [
            {"token": token, "valence": valence}
            for token, valence in RULE_WORD_KINDS.items()
        ],
    )
    rule_words = make_dataframe(
        spark,
        RULE_WORDS,
        [{"word": word, "kind": kind} for word, kind in KINDS.items()],
    )
    scores = collect_as_map(
        score_fn(articles, lexicon, rule_words), "article_id", "sentiment"
    )
    expected = {
        title: round(total / math.sqrt(total**2 + 15), 4)
        for title, total in valence_sums.items()
    }
    assert {title: scores[i] for i, title in enumerate(valence_sums)} == expected


def test_basic_rules(spark):
    assert_scores(spark, score_with_rules, BASIC_RULE_CASES)


def test_full_rule_set_applies_basic_and_extended_rules(spark):
    assert_scores(spark, score_with_all_rules, BASIC_RULE_CASES | EXTENDED_RULE_CASES)


def test_published_idioms_do_not_require_lexicon_entries(spark):
    assert_scores(spark, score_with_all_rules, PUBLISHED_IDIOMS)


def test_custom_idioms_are_scored_once_and_override_word_valences(
    spark, either_dictionary_plan
):
    phrases = {
        "good bad": 1.0,
        "good bad day": -3.0,
        "day one": 2.0,
        "all but good": 0.5,
        "no good reason": 0.0,
    }
    idioms = make_dataframe(
        spark,
        IDIOMS,
        [{"phrase": phrase, "valence": valence} for phrase, valence in phrases.items()],
    )
    emoji = make_dataframe(spark, EMOJI, [{"symbol": "🌅", "description": "Day one."}])
    valence_sums = {
        "good bad": 1,
        "Good,\nbad; good bad": 2,
        "good and bad": 0,
        "good bad day one": -3,
        "not day one": 2 * -0.74,
        "not good bad day good": (-3 + 2) * -0.74,
        "DAY ONE began": 2.733,
        "shan't be good": 2 * -0.74,
        "good all but good good": 4.5,
        "no good reason": 0,
        "good🌅\ufe0f🌅🚀": 6,
    }
    assert_scores(
        spark, partial(score_with_all_rules, emoji=emoji, idioms=idioms), valence_sums
    )


def test_each_idiom_in_test_data_scores_its_normalized_valence(spark):
    dictionaries = load_tables(
        spark, get_test_data_dir("sf0.01"), "lexicon", "rule_words", "emoji", "idioms"
    )
    idioms = dictionaries[-1].collect()
    articles = make_dataframe(
        spark,
        ARTICLES,
        [make_article(i, title=idiom.phrase) for i, idiom in enumerate(idioms)],
    )
    assert collect_as_map(
        score_with_all_rules(articles, *dictionaries), "article_id", "sentiment"
    ) == {
        i: round(idiom.valence / math.sqrt(idiom.valence**2 + 15), 4)
        for i, idiom in enumerate(idioms)
    }


def test_context_rules_change_some_opinion_article_labels(spark):
    label_differs = list(
        collect_as_map(
            opinion_sentiment(spark, get_test_data_dir("sf0.001")),
            "article_id",
            "label_differs",
        ).values()
    )
    assert 0 < sum(label_differs) < len(label_differs)


def test_full_and_basic_rule_sets_score_same_articles_and_mostly_agree(spark):
    data_dir = get_test_data_dir("sf0.01")
    basic_scores = collect_as_map(
        sentiment_with_rules(spark, data_dir), "article_id", "sentiment"
    )
    full_scores = collect_as_map(
        sentiment_full_rule_set(spark, data_dir).filter("NOT is_opinion"),
        "article_id",
        "sentiment",
    )
    assert basic_scores.keys() == full_scores.keys()
    assert all(-1 <= score <= 1 for score in full_scores.values())
    assert sum(
        full_scores[article_id] == score for article_id, score in basic_scores.items()
    ) > 0.95 * len(basic_scores)


def test_word_lookup_matches_python_reference(spark, configure, either_dictionary_plan):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(5)
    valences = odd_tables.LEXICON | {"": 1.0, "οδός": 1.0}
    texts = [
        *(odd_tables.generate_edge_case_text(rng) for _ in range(300)),
        " ΟΔΌΣ",
        "good " * 20_000,
    ]
    df = make_dataframe(
        spark,
        build_schema(id=INT, text=STRING),
        [{"id": i, "text": text} for i, text in enumerate(texts)],
    )
    lexicon = make_dataframe(
        spark,
        LEXICON,
        [{"token": token, "valence": valence} for token, valence in valences.items()],
    )

    expected = {i: [] for i in range(len(texts))}
    for i, text in enumerate(texts):
        for position, raw_token in enumerate((text or "").split()):
            word = (
                raw_token
                if len(raw_token.strip(string.punctuation)) < 3
                else raw_token.strip(string.punctuation)
            )
            if (token := word.lower()) in valences:
                expected[i].append(
                    {
                        "position": position,
                        "word": word,
                        "token": token,
                        "valence": valences[token],
                    }
                )

    assert (
        collect_as_map(with_known_words(df, col("text"), lexicon), "id", "words")
        == expected
    )
    valence_sums = collect_as_map(
        with_valence_sum(df, col("text"), lexicon), "id", "valence_sum"
    )
    assert valence_sums == pytest.approx(
        {i: sum(word["valence"] for word in words) for i, words in expected.items()}
    )
