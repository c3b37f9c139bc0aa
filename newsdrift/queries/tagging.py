"""Queries for linking articles to tickers and inspecting the stored tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsdrift.functions.tags import is_tagged
from newsdrift.operators import linking
from newsdrift.operators.tags import co_mentions, numbered_tags, with_in_universe
from newsdrift.plans.repairs import standardize_tags
from newsdrift.plans.tagging import retag_archive, tag_untagged
from newsdrift.queries.trial import ScratchStore, is_inserted_or_updated
from newsdrift.queries.views import load_tables
from newsdrift.sources.inputs import load


def normalize_search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's normalized text for name matching, with and without the body."""
    return load(spark, data_dir, "articles").select(
        col("id").alias("article_id"),
        linking.search_text().alias("search_text"),
        linking.search_text(use_body=False).alias("short_text"),
    )


def ticker_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the phrase dictionary from each ticker's normalized symbol, official name and aliases."""
    return linking.build_phrase_dictionary(load(spark, data_dir, "universe"))


def ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers mentioned in each article, along with the match type."""
    return linking.find_mentions(*load_tables(spark, data_dir, "articles", "universe"))


def loose_ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers mentioned in each article, ignoring punctuation within names."""
    return linking.find_loose_mentions(
        *load_tables(spark, data_dir, "articles", "universe")
    )


def phrase_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches per dictionary phrase to identify unused, ambiguous and overly broad phrases."""
    return linking.audit_phrases(*load_tables(spark, data_dir, "articles", "universe"))


def article_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored tag lists into one row per tag, flagging duplicates and unknown tickers."""
    articles_df, universe_df = load_tables(spark, data_dir, "articles", "universe")
    return with_in_universe(numbered_tags(articles_df), universe_df)


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two tickers are tagged in the same article and therefore share its sentiment score."""
    return co_mentions(load(spark, data_dir, "articles"))


def tag_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the untagged articles and return the stored tags for all articles."""
    scratch = ScratchStore(spark, data_dir, "articles")
    tag_untagged(spark, scratch.input("universe"), scratch.store)
    is_processed = (is_inserted_or_updated() | ~is_tagged()).alias("processed")
    is_changed = is_inserted_or_updated().alias("changed")
    return scratch.read("articles", "tickers").select(
        "id", "tickers", is_processed, is_changed
    )


def retag_all_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retag the entire archive and return each article's old and new tags."""
    scratch = ScratchStore(spark, data_dir, "articles")
    retag_archive(spark, scratch.input("universe"), scratch.store)
    old_tickers = col("before.tickers").alias("old_tickers")
    return scratch.read("articles", "tickers").select(
        "id", old_tickers, "tickers", is_inserted_or_updated().alias("changed")
    )


def repair_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize manually edited tag lists and return the stored tags for all articles."""
    scratch = ScratchStore(spark, data_dir, "articles")
    standardize_tags(spark, scratch.store)
    return scratch.read("articles", "tickers").select(
        "id", "tickers", is_inserted_or_updated().alias("changed")
    )
