"""Queries for forward returns after article publication and the datasets built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsdrift.operators import returns
from newsdrift.operators.merge import diff_rows
from newsdrift.plans import datasets
from newsdrift.plans.price_loads import load_downloads
from newsdrift.queries.trial import ScratchStore
from newsdrift.queries.views import load_tables, load_article_tags
from newsdrift.schemas import CHANGE_TYPE_COLUMN, DELETED, FORWARD_RETURNS, RETURNS_KEY
from newsdrift.scratch import materialize
from newsdrift.sources.inputs import load, read_dataset
from newsdrift.sources.layouts import declare_monthly_partitioning
from newsdrift.sources.store import returns_table


def build_returns_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the dataset of 1-, 2- and 5-day forward returns for each article and tag."""
    returns_path = ScratchStore(spark, data_dir).output("returns")
    datasets.build_returns(spark, data_dir, returns_path)
    return returns_table(spark, returns_path).read()


def build_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the model dataset: forward returns joined with article sentiment."""
    scratch = ScratchStore(spark, data_dir)
    scratch.build_datasets()
    datasets.build_model(
        spark,
        scratch.output("returns"),
        scratch.output("sentiment"),
        scratch.output("model"),
    )
    return read_dataset(spark, scratch.output("model"))


def update_returns_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw prices, incrementally update the returns dataset and return it with each row's merge outcome."""
    scratch = ScratchStore(spark, data_dir, "articles", "prices")
    returns_path = scratch.output("returns")
    declare_monthly_partitioning(spark, returns_path, "published_at")
    datasets.build_returns(spark, scratch.store, returns_path)
    columns = [*RETURNS_KEY, *FORWARD_RETURNS.names]
    previous_df = materialize(
        returns_table(spark, returns_path).read().select(*columns)
    )
    load_downloads(
        spark,
        scratch.input("universe"),
        scratch.input("price_downloads"),
        scratch.store,
    )
    datasets.update_returns(spark, scratch.store, returns_path)
    updated_df = returns_table(spark, returns_path).read().select(*columns).distinct()
    diff_df = diff_rows(updated_df, previous_df, RETURNS_KEY, FORWARD_RETURNS.names)
    return diff_df.filter(col(CHANGE_TYPE_COLUMN) != DELETED).withColumnRenamed(
        CHANGE_TYPE_COLUMN, "outcome"
    )


def returns_preview(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Preview the first `limit` rows of the returns dataset in output order, without writing it."""
    articles_df, prices_df = load_tables(spark, data_dir, "articles", "prices")
    return returns.returns_dataset(articles_df, prices_df, limit)


def closes_around_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous and next close for each tagged article, or the reason a close is missing."""
    tags_df = load_article_tags(spark, data_dir).select("article_id", "ticker", "day")
    return returns.closes_around(tags_df, load(spark, data_dir, "prices")).drop("day")


def trading_day_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns over trading days, so horizons stay distinct across weekends and holidays."""
    return returns.returns_over_trading_days(
        load_article_tags(spark, data_dir), load(spark, data_dir, "prices")
    )


def tradable_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns from the first open after the publication date to avoid look-ahead bias."""
    return returns.returns_from_next_open(
        load_article_tags(spark, data_dir), load(spark, data_dir, "prices")
    )


def adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns from adjusted closes, so splits and dividends are not mistaken for news reactions."""
    return returns.returns_from_adjusted_closes(
        load_article_tags(spark, data_dir), load(spark, data_dir, "prices")
    )
