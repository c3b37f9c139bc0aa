"""Queries that parse feeds and ingest them into the article store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsdrift.operators import feeds
from newsdrift.operators.salvage import salvage_entries
from newsdrift.plans import ingest
from newsdrift.queries.trial import ScratchStore, is_inserted_or_updated
from newsdrift.queries.views import load_tables
from newsdrift.schemas import ARTICLES, CHANGE_TYPE_COLUMN
from newsdrift.sources.inputs import load


def parse_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all well-formed RSS and Atom documents into a single table of entries."""
    return feeds.parse_documents(
        feeds.deduplicate_documents(load(spark, data_dir, "feed_documents"))
    )


def recover_broken_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover entries from malformed or truncated documents and strip their markup."""
    return salvage_entries(
        feeds.deduplicate_documents(load(spark, data_dir, "feed_documents"))
    )


def feed_entry_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw entry's UTC publication time and the field it was parsed from."""
    entries_df = feeds.with_publication_time(load(spark, data_dir, "feed_entries"))
    return entries_df.select(
        "poll_id", "entry_seq", "published_at", "time_from"
    ).distinct()


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable documents and new, duplicate and undated entries per feed."""
    return feeds.feed_health(
        *load_tables(spark, data_dir, "feed_documents", "feeds", "articles")
    )


def ingest_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed documents and return the article table with inserted rows flagged."""
    scratch = ScratchStore(spark, data_dir, "articles")
    ingest.ingest_documents(
        spark, scratch.input("feeds"), scratch.input("feed_documents"), scratch.store
    )
    return scratch.read("articles").select(
        *ARTICLES.names, is_inserted_or_updated().alias("is_new")
    )


def ingest_feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed entries and return the article table with inserted rows flagged."""
    scratch = ScratchStore(spark, data_dir, "articles")
    ingest.ingest_entries(
        spark, scratch.input("feeds"), scratch.input("feed_entries"), scratch.store
    )
    return scratch.read("articles").select(
        *ARTICLES.names, is_inserted_or_updated().alias("is_new")
    )


def upsert_revised_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest revision of each article and return the article table with each row's merge outcome."""
    scratch = ScratchStore(spark, data_dir, "articles")
    ingest.merge_revised_entries(
        spark, scratch.input("feeds"), scratch.input("feed_entries"), scratch.store
    )
    merged_df = scratch.read("articles", *ingest.REVISABLE)
    return merged_df.select(
        "url",
        "source",
        "published_at",
        *ingest.REVISABLE,
        col(CHANGE_TYPE_COLUMN).alias("outcome")
    )
