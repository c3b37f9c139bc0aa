"""Streaming upserts that deduplicate by key, keeping the earliest row in polling order even if it arrives last.

Rows written by a stream store their polling position in the extra `arrival` column, and are overwritten by rows
with an earlier position. Rows written or rewritten by a batch job have no `arrival` and are never overwritten.
Each micro-batch reports its inserted and updated row counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from newsdrift.functions.scores import sentiment_label
from newsdrift.operators.feeds import documents_to_articles, entries_to_articles
from newsdrift.operators.linking import with_mentioned_tickers
from newsdrift.operators.merge import first_per_key
from newsdrift.operators.price_lines import LOOKBACK_DAYS, downloads_to_bars
from newsdrift.operators.sentiment import with_sentiment
from newsdrift.plans.loading import (
    upsert_preserving_ids,
    find_upsert_changes,
    filter_new_keys,
)
from newsdrift.schemas import (
    ARTICLE_KEY,
    ARTICLES,
    DOUBLE,
    ENTRY_ARRIVAL,
    INSERTED,
    INT,
    LONG,
    PRICE_KEY,
    PRICES,
    STRING,
    TIMESTAMP_NTZ,
    UPDATED,
    build_schema,
)
from newsdrift.sources.store import article_table, price_table
from newsdrift.sources.table import Table
from newsdrift.streaming.runner import (
    BatchCallback,
    build_foreach_batch_writer,
    log_counts,
)

_LINE_ARRIVAL = build_schema(fetched_at=TIMESTAMP_NTZ, download_id=LONG, line_no=INT)
_SIGNALS = build_schema(
    url=STRING,
    source=STRING,
    published_at=TIMESTAMP_NTZ,
    sentiment=DOUBLE,
    mentioned=ArrayType(STRING),
    arrival=ENTRY_ARRIVAL,
)


def ingest_entries(
    entries: DataFrame, feeds: DataFrame, store: str, report: BatchCallback = log_counts
) -> DataStreamWriter:
    """Build a writer that upserts a stream of feed entries into the article store."""

    def upsert_batch(batch: DataFrame, _batch_id: int) -> dict:
        table = article_table(
            entries.sparkSession, store, build_schema(ARTICLES, arrival=ENTRY_ARRIVAL)
        )
        deduplicated = first_per_key(
            entries_to_articles(batch, feeds), ARTICLE_KEY, "arrival"
        )
        return upsert_preserving_ids(
            table,
            _filter_new_or_earlier_rows(table, deduplicated, ARTICLE_KEY),
            ARTICLE_KEY,
        )

    return build_foreach_batch_writer(entries, upsert_batch, report)


def load_downloads(
    downloads: DataFrame,
    universe: DataFrame,
    store: str,
    lookback_days: int = LOOKBACK_DAYS,
    report: BatchCallback = log_counts,
) -> DataStreamWriter:
    """Build a writer that upserts a stream of price lines into the price store."""

    def upsert_batch(batch: DataFrame, _batch_id: int) -> dict:
        table = price_table(
            downloads.sparkSession, store, build_schema(PRICES, arrival=_LINE_ARRIVAL)
        )
        deduplicated = first_per_key(
            downloads_to_bars(batch, universe, lookback_days), PRICE_KEY, "arrival"
        )
        return upsert_preserving_ids(
            table,
            _filter_new_or_earlier_rows(table, deduplicated, PRICE_KEY),
            PRICE_KEY,
        )

    return build_foreach_batch_writer(downloads, upsert_batch, report)


def signal_documents(
    documents: DataFrame,
    feeds: DataFrame,
    universe: DataFrame,
    lexicon: DataFrame,
    store: str,
    output: str,
    report: BatchCallback = log_counts,
) -> DataStreamWriter:
    """Build a writer that adds ticker mentions and sentiment to incoming feed entries whose URLs are not in the store.

    Articles without mentions are also written, because they are needed to deduplicate later entries with the same URL.
    """
    spark = documents.sparkSession

    def upsert_batch(batch: DataFrame, _batch_id: int) -> dict:
        signals = _signal_table(spark, output)
        deduplicated = first_per_key(
            documents_to_articles(batch, feeds), ARTICLE_KEY, "arrival"
        )
        articles = _filter_new_or_earlier_rows(
            signals,
            filter_new_keys(article_table(spark, store), deduplicated, ARTICLE_KEY),
            ARTICLE_KEY,
        )
        counts = signals.merge(
            with_sentiment(
                with_mentioned_tickers(articles, universe, use_body=False), lexicon
            )
        )
        return {change_type: counts[change_type] for change_type in (INSERTED, UPDATED)}

    return build_foreach_batch_writer(documents, upsert_batch, report)


def read_signals(spark: SparkSession, location: str) -> DataFrame:
    """Read the current output of `signal_documents`, with one row per article and mentioned ticker."""
    signals = _signal_table(spark, location).read()
    ticker = explode("mentioned").alias("ticker")
    return signals.select(
        "url",
        ticker,
        "source",
        "published_at",
        "sentiment",
        sentiment_label().alias("label"),
    )


def _signal_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, _SIGNALS, ARTICLE_KEY)


def _filter_new_or_earlier_rows(
    table: Table, candidates: DataFrame, key: Sequence[str]
) -> DataFrame:
    return find_upsert_changes(
        table,
        candidates,
        key,
        [*table.key, "arrival"],
        col("arrival") < col("stored.arrival"),
    )
