"""Path-based entry points for the streaming jobs.

Each job reads files as they arrive in a directory; `landing` directories contain Parquet files. A job stops once all
available data is processed, unless a trigger `interval` such as '1 minute' keeps it running, and resumes from its
`checkpoint` on restart. Jobs that load rows log the counts of each micro-batch and return the totals.
"""

from functools import partial

from pyspark.sql import SparkSession

from newsdrift.operators.price_lines import LOOKBACK_DAYS
from newsdrift.schemas import (
    ARTICLES,
    FEED_DOCUMENTS,
    FEED_ENTRIES,
    LEXICON,
    PRICE_DOWNLOADS,
    PRICES,
)
from newsdrift.sources.config import read_feeds, read_universe
from newsdrift.sources.feed_folders import stream_feed_folders
from newsdrift.sources.inputs import read_input
from newsdrift.sources.store import article_table, price_table
from newsdrift.streaming import aggregates, loads, maturing, pairs, watch
from newsdrift.streaming.runner import read_landing_stream, run, run_and_sum_counts


def stream_entries(
    spark: SparkSession,
    feeds: str,
    landing: str,
    store: str,
    checkpoint: str,
    interval: str | None = None,
) -> dict:
    """Ingest incoming feed entries into the article store."""
    entries = read_landing_stream(spark, landing, FEED_ENTRIES)
    return run_and_sum_counts(
        partial(loads.ingest_entries, entries, read_feeds(spark, feeds), store),
        checkpoint,
        interval,
    )


def stream_downloads(
    spark: SparkSession,
    universe: str,
    landing: str,
    store: str,
    checkpoint: str,
    interval: str | None = None,
) -> dict:
    """Load incoming price lines into the price store."""
    downloads = read_landing_stream(spark, landing, PRICE_DOWNLOADS)
    build_writer = partial(
        loads.load_downloads,
        downloads,
        read_universe(spark, universe),
        store,
        LOOKBACK_DAYS,
    )
    return run_and_sum_counts(build_writer, checkpoint, interval)


def stream_signals(
    spark: SparkSession,
    feeds: str,
    universe: str,
    lexicon: str,
    landing: str,
    store: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> dict:
    """Transform incoming feed documents into a table of ticker signals."""
    documents = read_landing_stream(spark, landing, FEED_DOCUMENTS)
    lookups = (
        read_feeds(spark, feeds),
        read_universe(spark, universe),
        read_input(spark, lexicon, LEXICON),
    )
    return run_and_sum_counts(
        partial(loads.signal_documents, documents, *lookups, store, output),
        checkpoint,
        interval,
    )


def stream_windows(
    spark: SparkSession,
    lexicon: str,
    landing: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Aggregate news volume and sentiment per ticker over sliding windows of incoming articles."""
    articles = read_landing_stream(spark, landing, ARTICLES)
    run(
        aggregates.track_windows(articles, read_input(spark, lexicon, LEXICON), output),
        checkpoint,
        interval,
    )


def stream_correlation(
    spark: SparkSession,
    lexicon: str,
    landing: str,
    store: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Track the correlation between incoming articles' sentiment and returns computed from stored prices."""
    articles = read_landing_stream(spark, landing, ARTICLES)
    prices = price_table(spark, store).require().read()
    writer = aggregates.track_correlation(
        articles, prices, read_input(spark, lexicon, LEXICON), output
    )
    run(writer, checkpoint, interval)


def stream_returns(
    spark: SparkSession,
    landing: str,
    store: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> dict:
    """Update the forward returns of stored articles from incoming price bars."""
    bars = read_landing_stream(spark, landing, PRICES)
    articles = article_table(spark, store).require().read_partitioned()
    return run_and_sum_counts(
        partial(maturing.mature_returns, bars, articles, output), checkpoint, interval
    )


def stream_pairs(
    spark: SparkSession,
    lexicon: str,
    article_landing: str,
    price_landing: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> dict:
    """Track each incoming article's sentiment and returns, and whether it is still waiting for price bars."""
    articles = read_landing_stream(spark, article_landing, ARTICLES)
    bars = read_landing_stream(spark, price_landing, PRICES)
    build_writer = partial(
        pairs.pair_news_with_prices,
        articles,
        bars,
        read_input(spark, lexicon, LEXICON),
        output,
    )
    return run_and_sum_counts(build_writer, checkpoint, interval)


def watch_folders(
    spark: SparkSession,
    feeds: str,
    root: str,
    store: str,
    log: str,
    checkpoint: str,
    interval: str | None = None,
    quiet_seconds: float = 0,
    dialects: bool = False,
) -> dict:
    """Ingest new files from the feed directories under `root`, regardless of file name, and record them in `log`.

    If files are written in place rather than moved in atomically, use `quiet_seconds` to wait for writes to finish.
    `dialects` adds support for RSS 1.0 and namespace-prefixed Atom, and resolves relative links.
    """
    feeds_df = read_feeds(spark, feeds)
    documents = stream_feed_folders(spark, root, feeds_df, checkpoint, quiet_seconds)
    build_writer = partial(
        watch.load_landing_files, documents, feeds_df, store, log, dialects=dialects
    )
    return run_and_sum_counts(build_writer, checkpoint, interval, by_polling=True)
