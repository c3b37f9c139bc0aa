"""Streaming aggregations that update statistics incrementally as articles arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from newsdrift.operators.merge import prefilter_by_batch_keys
from newsdrift.operators.moments import (
    STATISTICS_AND_MOMENTS_SCHEMA,
    compute_moments,
    pool_moments,
    statistics_by_horizon,
    with_fitted_line,
)
from newsdrift.operators.news_flow import mean_sentiment, aggregate_sliding_sentiment
from newsdrift.operators.returns import build_model_rows
from newsdrift.operators.sentiment import score_articles
from newsdrift.operators.tags import explode_tags
from newsdrift.plans.loading import find_upsert_changes
from newsdrift.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from newsdrift.sources.table import Table
from newsdrift.streaming.runner import build_idempotent_writer

_WINDOW_KEY = build_schema(ticker=STRING, window_start=TIMESTAMP_NTZ)
_WINDOW_TOTALS = build_schema(
    n_articles=LONG, n_positive=LONG, n_negative=LONG, sentiment_bp=LONG
)


def track_windows(
    articles: DataFrame, lexicon: DataFrame, output: str
) -> DataStreamWriter:
    """Build a stream writer that maintains per-ticker news totals over sliding 24-hour windows."""

    def process_batch(table: Table, batch_df: DataFrame, notes: dict) -> None:
        batch_totals_df = aggregate_sliding_sentiment(
            explode_tags(score_articles(batch_df, lexicon))
        )
        changes_df = find_upsert_changes(
            table, batch_totals_df, table.key, _WINDOW_TOTALS.names, replaces=lit(True)
        )
        running_totals = {
            name: col(name) + coalesce(f"stored.{name}", lit(0))
            for name in _WINDOW_TOTALS.names
        }
        table.merge(changes_df.withColumns(running_totals), notes)

    return build_idempotent_writer(
        articles, partial(_window_table, articles.sparkSession, output), process_batch
    )


def read_windows(spark: SparkSession, location: str) -> DataFrame:
    """Read the current output of `track_windows`: news volume and mean sentiment per ticker and window."""
    return (
        _window_table(spark, location)
        .read()
        .withColumn("mean_sentiment", mean_sentiment())
        .drop("sentiment_bp")
    )


def track_correlation(
    articles: DataFrame, prices: DataFrame, lexicon: DataFrame, output: str
) -> DataStreamWriter:
    """Build a stream writer that maintains the correlation and regression line for each horizon.

    The moments of each micro-batch are pooled into three rows, one per horizon.
    """

    def process_batch(table: Table, batch_df: DataFrame, notes: dict) -> None:
        batch_prices_df = prefilter_by_batch_keys(
            prices, explode_tags(batch_df).select("ticker").distinct(), ["ticker"]
        )
        batch_moments_df = compute_moments(
            build_model_rows(batch_df, batch_prices_df, lexicon)
        )
        pooled_df = pool_moments(
            batch_moments_df.unionByName(table.read().select(*batch_moments_df.columns))
        )
        table.replace(with_fitted_line(pooled_df), notes=notes)

    return build_idempotent_writer(
        articles,
        partial(_correlation_table, articles.sparkSession, output),
        process_batch,
    )


def read_correlation(spark: SparkSession, location: str) -> DataFrame:
    """Read the current output of `track_correlation` for every horizon."""
    return statistics_by_horizon(_correlation_table(spark, location).read())


def _window_table(spark: SparkSession, location: str) -> Table:
    return Table(
        spark, location, build_schema(_WINDOW_KEY, _WINDOW_TOTALS), _WINDOW_KEY.names
    )


def _correlation_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, STATISTICS_AND_MOMENTS_SCHEMA)
