"""Stream-stream join of news and prices that supports out-of-order arrival.

The state store resolves as-of bars per ticker and day (see `asof_state`). Articles bypass it and go directly to the
output table, which is partitioned by month. When a late bar revises a day's result, only that day's partition is read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamWriter

from newsdrift.functions.times import to_day
from newsdrift.operators.asof import KEY, join_by_day
from newsdrift.operators.merge import prefilter_by_batch_keys, union_by_name
from newsdrift.operators.returns import has_returns, return_columns
from newsdrift.operators.sentiment import filter_scorable_articles, with_sentiment
from newsdrift.operators.tags import explode_tags
from newsdrift.plans.loading import filter_new_keys
from newsdrift.schemas import (
    CHANGE_TYPE_COLUMN,
    DOUBLE,
    FORWARD_RETURNS,
    INSERTED,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    UNCHANGED,
    UPDATED,
    build_schema,
)
from newsdrift.scratch import materialize
from newsdrift.sources.layouts import MonthlyTable
from newsdrift.sources.store import TIMED_RETURNS_KEY
from newsdrift.streaming.asof_state import ASOF_BAR_NAMES, asof_join_bars
from newsdrift.streaming.runner import (
    BatchCallback,
    adaptive_plans,
    get_batch_commit_metadata,
    build_foreach_batch_writer,
    log_counts,
)

_NEWS = build_schema(
    article_id=LONG, ticker=STRING, published_at=TIMESTAMP_NTZ, sentiment=DOUBLE
)
_OUTCOME = build_schema(FORWARD_RETURNS, status=STRING)
_ARTICLE_COLUMNS = ["article_id", "tickers", "published_at", "title", "summary"]


def pair_news_with_prices(
    articles: DataFrame,
    bars: DataFrame,
    lexicon: DataFrame,
    output: str,
    report: BatchCallback = log_counts,
) -> DataStreamWriter:
    """Build a writer that maintains the sentiment, returns and `status` of each dated article and ticker tag.

    The status is 'complete' if all returns are available, 'partial' if some are, 'zero_base' if a base close of 0 makes
    them undefined, and 'waiting' otherwise. A redelivered article keeps its existing row. Each batch reports its `new`
    and `corrected` pair counts.
    """
    spark = articles.sparkSession
    news = filter_scorable_articles(articles).select(*_ARTICLE_COLUMNS)

    def process_batch(batch: DataFrame, batch_id: int) -> dict:
        # Every batch, even a retried one, must be evaluated exactly once for its state to be committed.
        batch = materialize(batch)
        with adaptive_plans(batch, spark):
            return upsert_pairs(_pair_table(spark, output), batch, batch_id)

    def upsert_pairs(pairs: MonthlyTable, batch: DataFrame, batch_id: int) -> dict:
        asof_results = batch.dropna(subset=["is_revised"]).select(
            *KEY, "is_revised", *ASOF_BAR_NAMES
        )
        batch_articles = (
            batch.dropna(subset=["article_id"])
            .select(*_ARTICLE_COLUMNS)
            .dropDuplicates(["article_id"])
        )
        new_pairs = filter_new_keys(
            pairs,
            explode_tags(with_sentiment(batch_articles, lexicon)).select(*_NEWS.names),
            pairs.key,
        )
        candidates = union_by_name(
            new_pairs.withColumn("day", to_day(pairs.time)),
            _read_stored_pairs_for_days(asof_results.filter("is_revised"), pairs),
        )
        joined = join_by_day(candidates, asof_results)
        is_unchanged = col("written") == struct(*_OUTCOME.names)
        change_type = (
            when(col("written").isNull(), INSERTED)
            .when(is_unchanged, UNCHANGED)
            .otherwise(UPDATED)
        )
        counts = pairs.merge(
            joined.withColumns(_outcome_columns()).withColumn(
                CHANGE_TYPE_COLUMN, change_type
            ),
            get_batch_commit_metadata(pairs, batch_id),
        )
        return {"new": counts[INSERTED], "corrected": counts[UPDATED]}

    return build_foreach_batch_writer(
        union_by_name(news, asof_join_bars(explode_tags(news), bars)),
        process_batch,
        report,
    ).outputMode("update")


def read_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of `pair_news_with_prices`."""
    return _pair_table(spark, output).read()


def _pair_table(spark: SparkSession, location: str) -> MonthlyTable:
    return MonthlyTable(
        spark,
        location,
        build_schema(_NEWS, _OUTCOME),
        TIMED_RETURNS_KEY,
        time="published_at",
    )


def _read_stored_pairs_for_days(
    ticker_days: DataFrame, pairs: MonthlyTable
) -> DataFrame:
    """Read a superset of the stored pairs matching `ticker_days`, with their stored outcome in the `written` struct."""
    partition_rows = pairs.read_periods(
        pairs.periods_in(ticker_days.withColumnRenamed("day", pairs.time))
    )
    stored_pairs = partition_rows.select(
        *_NEWS.names,
        to_day(pairs.time).alias("day"),
        struct(*_OUTCOME.names).alias("written")
    )
    return (
        prefilter_by_batch_keys(stored_pairs, ticker_days, KEY)
        if pairs.is_large
        else stored_pairs
    )


def _outcome_columns() -> dict[str, Column]:
    status = (
        when(has_returns() & col(ASOF_BAR_NAMES[-1]).isNotNull(), "complete")
        .when(has_returns(), "partial")
        .when(col("before.close") == 0, "zero_base")
        .otherwise("waiting")
    )
    return {
        name: when(has_returns(), value) for name, value in return_columns().items()
    } | {"status": status}
