"""Monitoring and data quality queries for the article and price stores."""

from pyspark.sql import DataFrame, SparkSession

from newsdrift.operators import diagnostics, news_flow
from newsdrift.operators.market import gaps_with_news
from newsdrift.queries.views import load_tables, load_article_tags
from newsdrift.sources.inputs import load


def diagnose_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently inserted articles, along with the count of tagged articles."""
    return diagnostics.latest_inserted(load(spark, data_dir, "articles"))


def no_match_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tagged counts, time ranges and the latest tagged articles to help debug an empty returns dataset."""
    return diagnostics.explain_no_match(
        *load_tables(spark, data_dir, "articles", "prices")
    )


def articles_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per source, in descending order of count."""
    return diagnostics.count_by_source(load(spark, data_dir, "articles"))


def latest_prices_of_ticker(
    spark: SparkSession, data_dir: str, ticker: str = "ZVRQ"
) -> DataFrame:
    """Return the five latest price bars for a ticker."""
    return diagnostics.latest_bars(load(spark, data_dir, "prices"), ticker)


def store_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles and bars affected by each data quality issue that silently drops or distorts returns."""
    return diagnostics.count_quality_issues(
        *load_tables(spark, data_dir, "articles", "prices", "universe")
    )


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ticker has news and prices, and whether they overlap in time."""
    return diagnostics.coverage_by_ticker(
        *load_tables(spark, data_dir, "articles", "prices", "universe")
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing trading days in each price history, along with the articles published during them."""
    return gaps_with_news(
        load_article_tags(spark, data_dir), load(spark, data_dir, "prices")
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of tickers and headlines for each source, per month and overall."""
    return news_flow.approx_distinct_by_source(load(spark, data_dir, "articles"))


def approx_top_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tickers by news volume for each month."""
    return news_flow.top_tickers_per_month(load(spark, data_dir, "articles"))
