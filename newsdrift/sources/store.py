"""Accessors for the store (a directory with the article and price tables) and the datasets derived from it."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from newsdrift.schemas import (
    ARTICLE_KEY,
    ARTICLES,
    MODEL,
    PRICE_KEY,
    PRICES,
    RETURNS,
    RETURNS_KEY,
    SENTIMENT,
)
from newsdrift.sources.inputs import table_location
from newsdrift.sources.layouts import MonthlyTable, open_table
from newsdrift.sources.table import Table


class OutputTableSpec(NamedTuple):
    """A table written by a refresh: its schema, natural key, and the time column used for monthly partitioning."""

    schema: StructType
    key: tuple[str, ...]
    time: str


OUTPUTS = {
    "articles": OutputTableSpec(ARTICLES, ARTICLE_KEY, "published_at"),
    "prices": OutputTableSpec(PRICES, PRICE_KEY, "date"),
    "returns": OutputTableSpec(RETURNS, RETURNS_KEY, "published_at"),
    "sentiment": OutputTableSpec(SENTIMENT, ("article_id",), "published_at"),
    "model": OutputTableSpec(MODEL, RETURNS_KEY, "published_at"),
}

# The article already determines `published_at`, but including it in the key lets a merge prune monthly partitions.
TIMED_RETURNS_KEY = (*RETURNS_KEY, "published_at")


def article_table(
    spark: SparkSession, store: str, schema: StructType = ARTICLES
) -> Table:
    """Open the store's article table, which has one row per URL."""
    return open_table(
        spark, table_location(spark, store, "articles"), schema, key=["id"]
    )


def price_table(spark: SparkSession, store: str, schema: StructType = PRICES) -> Table:
    """Open the store's price table, which has one bar per ticker and date."""
    return open_table(spark, table_location(spark, store, "prices"), schema, key=["id"])


def returns_table(spark: SparkSession, location: str) -> Table:
    """Open the returns dataset, which has one row per article tag."""
    return open_table(spark, location, RETURNS, TIMED_RETURNS_KEY)


def sentiment_table(spark: SparkSession, location: str) -> Table:
    """Open the sentiment dataset, which has one row per scored article."""
    return open_table(spark, location, SENTIMENT, key=["article_id"])


def open_monthly_tables(
    spark: SparkSession, store: str, table_names: Sequence[str] = tuple(OUTPUTS)
) -> dict[str, MonthlyTable]:
    """Open the named store tables and derived datasets, by default all five.

    Raises ValueError unless all of them are partitioned by month.
    """
    tables = {
        name: open_table(spark, f"{store}/{name}", OUTPUTS[name].schema)
        for name in table_names
    }
    if not all(isinstance(table, MonthlyTable) for table in tables.values()):
        raise ValueError(f"The store at {store} is not kept by month")
    return tables
