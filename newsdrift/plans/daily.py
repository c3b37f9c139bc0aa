"""Incremental daily refresh of a month-partitioned store. Computation and writes scale with the day's rows.

New articles are tagged before insertion, so the article and price tables are append-only. Each dataset records which
source files it has processed and uses the newer ones to determine what to score, recompute or join. The next run
therefore recovers from an interruption at any point, and unchanged partitions are not rewritten. An article can
reappear with any date, so a URL index identifies the partitions to check for duplicates.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from newsdrift.functions.tags import join_tags
from newsdrift.functions.times import to_day
from newsdrift.operators.feeds import documents_to_articles, entries_to_articles
from newsdrift.operators.linking import with_mentioned_tickers
from newsdrift.operators.merge import first_per_key, union_by_name
from newsdrift.operators.price_frames import frames_to_bars, inspect_frames
from newsdrift.operators.price_lines import LOOKBACK_DAYS, downloads_to_bars
from newsdrift.plans.datasets import update_model, update_returns, update_sentiment
from newsdrift.plans.loading import insert_with_ids, insert_if_absent, filter_new_keys
from newsdrift.plans.maintenance import create_store
from newsdrift.plans.tagging import tag_untagged
from newsdrift.plans.url_index import index_urls
from newsdrift.schemas import ARTICLE_KEY, PRICE_KEY, TABLES, TIMESTAMP_NTZ
from newsdrift.session import run_concurrently
from newsdrift.sources.config import read_feeds, read_universe
from newsdrift.sources.inputs import load, location_if_present, table_location
from newsdrift.sources.store import article_table, open_monthly_tables, price_table
from newsdrift.sources.table import create_empty_dataframe

RAW_TABLES = ("feed_documents", "feed_entries", "price_frames", "price_downloads")
DATASETS = ("returns", "sentiment", "model")


def start_by_month(
    spark: SparkSession,
    inputs: str,
    output: str,
    before: str,
    lookback_days: int = LOOKBACK_DAYS,
    use_body: bool = True,
    rules: bool = False,
    buckets: int = 0,
) -> dict:
    """Create a month-partitioned store and datasets from all raw rows fetched `before` a date (YYYY-MM-DD).

    The store is seeded with the `articles` and `prices` in `inputs`, if any, and untagged articles are tagged. The
    result has the same rows that `refresh` would produce, plus a URL index, and can then be updated with
    `refresh_day`. With `buckets` (see `create_store`), the daily check for existing URLs never shuffles the store,
    regardless of batch size.
    """
    is_before_cutoff = col("fetched_at") < _midnight(date.fromisoformat(before))
    optional_path = partial(location_if_present, spark, inputs)
    create_store(
        spark,
        output,
        optional_path("articles"),
        optional_path("prices"),
        by_month=True,
        buckets=buckets,
    )
    tag_counts = tag_untagged(
        spark, table_location(spark, inputs, "universe"), output, use_body
    )
    counts = _run_incremental_update(
        spark, inputs, output, is_before_cutoff, lookback_days, use_body, rules
    )
    return {"tag": tag_counts} | counts | {"urls": index_urls(spark, output)}


def refresh_day(
    spark: SparkSession,
    inputs: str,
    output: str,
    day: str,
    lookback_days: int = LOOKBACK_DAYS,
    use_body: bool = True,
    rules: bool = False,
) -> dict:
    """Load the news and prices fetched on `day` (YYYY-MM-DD) into a month-partitioned store.

    Only new articles are tagged and scored, and only the returns that new articles or bars can affect are
    recomputed. Returns each table's counts and the `months` whose files changed. Raises ValueError if the store
    was not initialized by `start_by_month`. See `refresh` for the options.
    """
    start = date.fromisoformat(day)
    is_fetched_on_day = (col("fetched_at") >= _midnight(start)) & (
        col("fetched_at") < _midnight(start + timedelta(1))
    )
    return _run_incremental_update(
        spark, inputs, output, is_fetched_on_day, lookback_days, use_body, rules
    )


def update_datasets(
    spark: SparkSession,
    store: str,
    lexicon: str,
    rule_words: str | None = None,
    emoji: str | None = None,
    idioms: str | None = None,
) -> dict:
    """Propagate all loads, repairs and tag changes in a month-partitioned store to its three datasets.

    Missing datasets are built. Returns each dataset's counts and the `months` whose files changed. Raises ValueError
    if the store is not partitioned by month. See `build_sentiment` for the dictionary arguments.
    """
    previous_periods = _get_table_periods(spark, store, DATASETS)
    returns_path, sentiment_path, model_path = (f"{store}/{name}" for name in DATASETS)
    counts = run_concurrently(
        spark,
        partial(update_returns, spark, store, returns_path),
        partial(
            update_sentiment,
            spark,
            store,
            lexicon,
            sentiment_path,
            rule_words,
            emoji,
            idioms,
        ),
    )
    return _with_changed_months(
        spark,
        store,
        previous_periods,
        [*counts, update_model(spark, returns_path, sentiment_path, model_path)],
    )


def last_fetched_day(spark: SparkSession, inputs: str) -> date | None:
    """Return the latest fetch date across all raw tables in a data folder."""
    fetch_times = union_by_name(
        *(
            _load_raw_table(spark, inputs, name).select("fetched_at")
            for name in RAW_TABLES
        )
    )
    return fetch_times.agg(F.max(to_day("fetched_at"))).first()[0]


def _run_incremental_update(
    spark: SparkSession,
    inputs: str,
    store: str,
    row_filter: Column,
    lookback_days: int,
    use_body: bool,
    rules: bool,
) -> dict:
    previous_periods = _get_table_periods(spark, store, ("articles", "prices"))
    input_path = partial(table_location, spark, inputs)
    optional_path = partial(location_if_present, spark, inputs)
    rule_paths = (
        (input_path("rule_words"), optional_path("emoji"), optional_path("idioms"))
        if rules
        else ()
    )
    feeds = read_feeds(spark, input_path("feeds"))
    universe = read_universe(spark, input_path("universe"))
    documents, entries, frames, downloads = (
        _load_raw_table(spark, inputs, name).filter(row_filter) for name in RAW_TABLES
    )

    def insert_articles() -> dict:
        table = article_table(spark, store)
        candidates = _union_in_arrival_order(
            documents_to_articles(documents, feeds), entries_to_articles(entries, feeds)
        )
        new_articles = filter_new_keys(
            table, first_per_key(candidates, ARTICLE_KEY, "arrival"), ARTICLE_KEY
        )
        tagged = with_mentioned_tickers(new_articles, universe, use_body).withColumn(
            "tickers", join_tags("mentioned")
        )
        return {"inserted": insert_with_ids(table, tagged, ARTICLE_KEY)}

    def insert_bars() -> dict:
        frame_bars = frames_to_bars(inspect_frames(frames), universe, lookback_days)
        candidates = _union_in_arrival_order(
            frame_bars, downloads_to_bars(downloads, universe, lookback_days)
        )
        return {
            "inserted": insert_if_absent(
                price_table(spark, store), candidates, PRICE_KEY
            )
        }

    load_counts = _with_changed_months(
        spark,
        store,
        previous_periods,
        run_concurrently(spark, insert_articles, insert_bars),
    )
    return load_counts | update_datasets(
        spark, store, input_path("lexicon"), *rule_paths
    )


def _get_table_periods(spark: SparkSession, store: str, names: Sequence[str]) -> dict:
    tables = open_monthly_tables(spark, store, names)
    return {name: table.periods for name, table in tables.items()}


def _with_changed_months(
    spark: SparkSession, store: str, before: dict, counts: Sequence[dict]
) -> dict:
    tables = open_monthly_tables(spark, store, list(before))
    return {
        name: table_counts | {"months": tables[name].changed_since(before[name])}
        for name, table_counts in zip(before, counts)
    }


def _load_raw_table(spark: SparkSession, inputs: str, name: str) -> DataFrame:
    return (
        load(spark, inputs, name)
        if location_if_present(spark, inputs, name)
        else create_empty_dataframe(spark, TABLES[name])
    )


def _union_in_arrival_order(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two batches with the same columns so that all rows of `first` sort before `second` by `arrival`."""
    first, second = (
        batch.withColumn("arrival", struct(lit(batch_index).alias("turn"), "arrival"))
        for batch_index, batch in enumerate([first, second])
    )
    return first.union(second)


def _midnight(day: date) -> Column:
    return lit(day.isoformat()).cast(TIMESTAMP_NTZ)
