"""Lexicon-based sentiment scoring of article text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, sort_array

from newsdrift.functions.scores import score_of
from newsdrift.functions.tags import is_tagged_and_dated
from newsdrift.functions.text import trim
from newsdrift.operators.word_search import with_known_words, with_valence_sum


def scoring_text() -> Column:
    """Concatenate an article's title and summary into the text to score."""
    return concat_ws(" ", "title", "summary")


def filter_scorable_articles(articles: DataFrame) -> DataFrame:
    """Keep tagged and dated articles, and rename `id` to `article_id`."""
    return articles.filter(is_tagged_and_dated()).withColumnRenamed("id", "article_id")


def with_sentiment(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `sentiment`: the sum of the text's word valences, normalized to [-1, 1]."""
    summed = with_valence_sum(articles, scoring_text(), lexicon)
    return summed.select(
        *articles.columns, score_of(col("valence_sum")).alias("sentiment")
    )


def with_lexicon_tokens(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `tokens`: a sorted array of the lexicon tokens in the text, including duplicates."""
    matched = with_known_words(articles, scoring_text(), lexicon.select("token"))
    return matched.select(*articles.columns, sort_array("words.token").alias("tokens"))


def score_articles(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return tagged and dated articles with their `sentiment` and the `text` that was scored."""
    return with_sentiment(filter_scorable_articles(articles), lexicon).withColumn(
        "text", trim(scoring_text())
    )
