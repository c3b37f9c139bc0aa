"""Queries that run the streaming jobs by replaying entire tables from the data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from newsdrift.queries.trial import ScratchStore, is_inserted_or_updated
from newsdrift.queries.views import load_tables
from newsdrift.schemas import CHANGE_TYPE_COLUMN
from newsdrift.streaming import aggregates, loads, maturing, pairs
from newsdrift.streaming.runner import replay, replay_streams


def stream_ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed entries into the store and return the inserted articles."""
    scratch = ScratchStore(spark, data_dir, "articles")
    entries_df, feeds_df = load_tables(spark, data_dir, "feed_entries", "feeds")
    replay(
        entries_df,
        "poll_id",
        partial(loads.ingest_entries, feeds=feeds_df, store=scratch.store),
    )
    inserted_df = scratch.read("articles").filter(is_inserted_or_updated())
    return inserted_df.select(
        "url", "source", "title", "published_at", "author", "summary"
    )


def stream_load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw price lines into the store and return the inserted bars."""
    scratch = ScratchStore(spark, data_dir, "prices")
    downloads_df, universe_df = load_tables(
        spark, data_dir, "price_downloads", "universe"
    )
    replay(
        downloads_df,
        "download_id",
        partial(loads.load_downloads, universe=universe_df, store=scratch.store),
    )
    return (
        scratch.read("prices")
        .filter(is_inserted_or_updated())
        .drop("id", CHANGE_TYPE_COLUMN)
    )


def stream_tag_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag and score a stream of raw feed documents and return the resulting ticker signals."""
    documents_df, *lookup_dfs = load_tables(
        spark, data_dir, "feed_documents", "feeds", "universe", "lexicon"
    )
    signals_path = ScratchStore(spark, data_dir).output("signals")
    replay(
        documents_df,
        "document_id",
        lambda stream_df: loads.signal_documents(
            stream_df, *lookup_dfs, data_dir, signals_path
        ),
    )
    return loads.read_signals(spark, signals_path)


def stream_ticker_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate an article stream into news volume and sentiment per ticker over sliding 24-hour windows."""
    scratch = ScratchStore(spark, data_dir)
    articles_df, lexicon_df = load_tables(spark, data_dir, "articles", "lexicon")
    job = partial(
        aggregates.track_windows, lexicon=lexicon_df, output=scratch.output("windows")
    )
    replay(articles_df, "id", job)
    return aggregates.read_windows(spark, scratch.output("windows"))


def stream_running_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running correlation and regression line for each horizon from an article stream."""
    scratch = ScratchStore(spark, data_dir)
    articles_df, prices_df, lexicon_df = load_tables(
        spark, data_dir, "articles", "prices", "lexicon"
    )
    job = partial(
        aggregates.track_correlation,
        prices=prices_df,
        lexicon=lexicon_df,
        output=scratch.output("correlation"),
    )
    replay(articles_df, "id", job)
    return aggregates.read_correlation(spark, scratch.output("correlation"))


def stream_maturing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the articles' forward returns incrementally from a stream of price bars."""
    scratch = ScratchStore(spark, data_dir)
    prices_df, articles_df = load_tables(spark, data_dir, "prices", "articles")
    job = partial(
        maturing.mature_returns, articles=articles_df, output=scratch.output("maturing")
    )
    replay(prices_df, "date", job)
    return maturing.read_matured_returns(spark, scratch.output("maturing"))


def stream_news_and_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the article and price streams and return each tagged article's sentiment, returns and status."""
    articles_df, prices_df, lexicon_df = load_tables(
        spark, data_dir, "articles", "prices", "lexicon"
    )
    output_path = ScratchStore(spark, data_dir).output("pairs")
    job = partial(pairs.pair_news_with_prices, lexicon=lexicon_df, output=output_path)
    replay_streams([(articles_df, "id"), (prices_df, "date")], job)
    return pairs.read_pairs(spark, output_path)
