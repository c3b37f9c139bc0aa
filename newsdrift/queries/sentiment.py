"""Queries for article sentiment and per-ticker sentiment over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, signum

from newsdrift.functions.text import truncate
from newsdrift.operators import news_flow, sentiment_rules
from newsdrift.operators.diagnostics import TITLE_PREVIEW_LENGTH
from newsdrift.operators.market import sentiment_panel
from newsdrift.operators.sentiment import filter_scorable_articles, with_sentiment
from newsdrift.operators.tags import explode_tags
from newsdrift.plans.datasets import build_sentiment
from newsdrift.queries.trial import ScratchStore
from newsdrift.queries.views import build_scored_tags, load_tables
from newsdrift.sources.inputs import load, location_if_present
from newsdrift.sources.store import sentiment_table


def score_article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the sentiment dataset: a lexicon score from -1 to 1 for each tagged article."""
    scratch = ScratchStore(spark, data_dir)
    build_sentiment(
        spark, data_dir, scratch.input("lexicon"), scratch.output("sentiment")
    )
    return sentiment_table(spark, scratch.output("sentiment")).read()


def sentiment_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score articles using rules for negation, boosters, capitalization, contrast and punctuation."""
    return sentiment_rules.score_with_rules(
        *load_tables(spark, data_dir, "articles", "lexicon", "rule_words")
    )


def sentiment_full_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score news and opinion articles with all rules, including idioms, modifiers, emoji and negation edge cases."""

    def score_table(table_name: str, is_opinion: bool) -> DataFrame:
        scored_df = sentiment_rules.score_with_all_rules(
            load(spark, data_dir, table_name),
            *_load_sentiment_dictionaries(spark, data_dir)
        )
        return scored_df.select(lit(is_opinion).alias("is_opinion"), "*")

    news_df = score_table("articles", False)
    has_opinions = location_if_present(spark, data_dir, "opinion_articles")
    return (
        news_df.union(score_table("opinion_articles", True))
        if has_opinions
        else news_df
    )


def opinion_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon-only and full rule set scores for opinion articles, flagging rows whose labels differ."""
    opinions_df, (lexicon_df, *rule_dfs) = load(
        spark, data_dir, "opinion_articles"
    ), _load_sentiment_dictionaries(spark, data_dir)
    plain_scores_df = with_sentiment(
        filter_scorable_articles(opinions_df), lexicon_df
    ).selectExpr("article_id", "sentiment AS plain_sentiment")
    scores_df = plain_scores_df.join(
        sentiment_rules.score_with_all_rules(opinions_df, lexicon_df, *rule_dfs),
        "article_id",
    )
    return scores_df.withColumn(
        "label_differs", signum("plain_sentiment") != signum("sentiment")
    )


def latest_news_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest articles per ticker with their sentiment. Only those articles are scored."""
    articles_df, lexicon_df = load_tables(spark, data_dir, "articles", "lexicon")
    latest_df = with_sentiment(
        news_flow.latest_per_ticker(
            explode_tags(filter_scorable_articles(articles_df))
        ),
        lexicon_df,
    )
    title_preview = truncate("title", TITLE_PREVIEW_LENGTH).alias("title_preview")
    return latest_df.select(
        "ticker", "place", "article_id", "published_at", "sentiment", title_preview
    )


def daily_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news volume and sentiment by ticker and day."""
    return news_flow.aggregate_daily_sentiment(build_scored_tags(spark, data_dir))


def sentiment_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table of trailing one-week sentiment and the next return per ticker and trading day."""
    return sentiment_panel(
        build_scored_tags(spark, data_dir), load(spark, data_dir, "prices")
    )


def _load_sentiment_dictionaries(
    spark: SparkSession, data_dir: str
) -> list[DataFrame | None]:
    def load_if_exists(table_name: str) -> DataFrame | None:
        return (
            load(spark, data_dir, table_name)
            if location_if_present(spark, data_dir, table_name)
            else None
        )

    return [
        *load_tables(spark, data_dir, "lexicon", "rule_words"),
        load_if_exists("emoji"),
        load_if_exists("idioms"),
    ]
