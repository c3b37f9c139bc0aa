"""Diagnostics for the article and price stores, including why the returns dataset may have fewer rows than expected."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline_outer,
    lit,
    row_number,
    struct,
    when,
)

from newsdrift.functions.aggregates import total
from newsdrift.functions.numbers import is_finite, nan_to_null
from newsdrift.functions.tags import (
    is_tagged,
    is_tagged_and_dated,
    join_tags,
    split_tags,
)
from newsdrift.functions.text import truncate, null_to_empty, trim
from newsdrift.functions.times import to_day, is_midnight
from newsdrift.operators.merge import union_by_name
from newsdrift.operators.ranks import with_ranks
from newsdrift.operators.returns import closes_around
from newsdrift.operators.sentiment import scoring_text
from newsdrift.operators.tags import explode_tags

TITLE_PREVIEW_LENGTH = 60


def describe_columns(df: DataFrame, store_name: str) -> DataFrame:
    """Return one row per column with its position, data type and null count."""
    column_stats = [
        struct(
            lit(store_name).alias("store_name"),
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(dtype).alias("data_type"),
            count("*").alias("n_rows"),
            count_if(col(name).isNull()).alias("n_null"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline_outer("columns"))


def latest_tagged(articles: DataFrame, limit: int) -> DataFrame:
    """Return the most recently published tagged articles, breaking ties by lowest id."""
    return (
        articles.filter(is_tagged_and_dated())
        .orderBy(desc("published_at"), "id")
        .limit(limit)
    )


def latest_inserted(articles: DataFrame, limit: int = 10) -> DataFrame:
    """Return the articles with the highest ids, each with the store's total count of tagged articles."""
    n_tagged = articles.agg(count_if(is_tagged())).scalar()
    latest_articles = (
        articles.select("id", "published_at", "tickers", "title")
        .orderBy(desc("id"))
        .limit(limit)
    )
    return latest_articles.withColumn("n_tagged", n_tagged)


def latest_bars(prices: DataFrame, ticker: str, limit: int = 5) -> DataFrame:
    """Return the latest price bars for a ticker."""
    return prices.filter(col("ticker") == ticker).orderBy(desc("date")).limit(limit)


def count_by_source(articles: DataFrame) -> DataFrame:
    """Count articles per source and rank the sources by that count."""
    counts = articles.groupBy("source").agg(count("*").alias("n_articles"))
    rank_input = counts.withColumns(
        {"order": struct(-col("n_articles"), "source"), "n": lit(1)}
    )
    return with_ranks(rank_input, [], "order").select(
        *counts.columns, (col("n_below") + 1).cast("int").alias("place")
    )


def explain_no_match(
    articles: DataFrame, prices: DataFrame, n_examples: int = 3
) -> DataFrame:
    """Return the latest tagged articles, each with article counts and the date ranges of both stores.

    If there are no tagged articles, return a single row with `example_no` set to 0.
    """
    combined = union_by_name(
        articles.select("id", "published_at", "tickers"), prices.select("date")
    )
    summary = combined.agg(
        (count("id") - count("published_at")).alias("n_missing_time"),
        count("published_at").alias("n_articles"),
        count_if(is_tagged_and_dated()).alias("n_tagged"),
        F.min(to_day("published_at")).alias("first_article_day"),
        F.max(to_day("published_at")).alias("last_article_day"),
        F.min(to_day("date")).alias("first_price_day"),
        F.max(to_day("date")).alias("last_price_day"),
    )
    examples = latest_tagged(articles, n_examples).select(
        row_number()
        .over(Window.orderBy(desc("published_at"), "id"))
        .alias("example_no"),
        col("id").alias("article_id"),
        to_day("published_at").alias("published_day"),
        "tickers",
        truncate("title", TITLE_PREVIEW_LENGTH).alias("title_preview"),
    )
    examples_array = examples.agg(collect_list(struct("*"))).scalar()
    return summary.select(inline_outer(examples_array), "*").fillna(0, ["example_no"])


def coverage_by_ticker(
    articles: DataFrame, prices: DataFrame, universe: DataFrame
) -> DataFrame:
    """Summarize news, price and return coverage for every ticker found in any of the inputs."""
    news = closes_around(explode_tags(articles), prices).select(
        "ticker", "published_at", "outcome"
    )
    configured_tickers = universe.select("ticker", lit(True).alias("configured"))
    return (
        union_by_name(news, prices.select("ticker", "date"), configured_tickers)
        .groupBy("ticker")
        .agg(
            (count("configured") > 0).alias("in_universe"),
            count("outcome").alias("n_articles"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
            count("date").alias("n_bars"),
            F.min("date").alias("first_bar"),
            F.max("date").alias("last_bar"),
            count_if(col("outcome") == "ok").alias("n_with_returns"),
        )
    )


def count_quality_issues(
    articles: DataFrame, prices: DataFrame, universe: DataFrame
) -> DataFrame:
    """Report rows checked, rows failed and the first failing id for each issue that drops or distorts returns."""
    high = nan_to_null("high")
    low = nan_to_null("low")
    close = nan_to_null("close")
    price_checks = {
        "bad_close": ~is_finite("close") | (col("close") <= 0),
        "high_below_low": high < low,
        "close_outside_range": (close < low) | (close > high),
        "negative_volume": col("volume") < 0,
        "not_midnight": ~is_midnight("date"),
    }
    article_checks = {
        "missing_time": col("published_at").isNull(),
        "no_wording": trim(scoring_text()) == "",
        "irregular_tag_list": join_tags(split_tags("tickers"))
        != null_to_empty("tickers"),
    }
    tag_checks = {name: col(name) for name in ("unknown_tag", "tag_without_prices")}
    unmatched_tag_lists = _tag_lists_with_unknown_tickers(articles, prices, universe)
    n_articles = articles.agg(count("*")).scalar()
    return union_by_name(
        _summarize_checks(articles, article_checks),
        _summarize_checks(unmatched_tag_lists, tag_checks, weight=col("n")).withColumn(
            "n_checked", n_articles
        ),
        _summarize_checks(prices, price_checks),
    )


def _tag_lists_with_unknown_tickers(
    articles: DataFrame, prices: DataFrame, universe: DataFrame
) -> DataFrame:
    """Return one row per distinct tag list containing a ticker missing from the universe or the prices.

    Each row includes the list's article count `n` and lowest article `id`.
    """
    known_tickers = (
        union_by_name(
            universe.select("ticker", lit(True).alias("configured")),
            prices.select("ticker", lit(True).alias("priced")),
        )
        .groupBy("ticker")
        .agg(F.max("configured").alias("configured"), F.max("priced").alias("priced"))
    )
    is_unknown = col("configured").isNull()
    is_unpriced = col("priced").isNull()
    return (
        articles.groupBy("tickers")
        .agg(count("*").alias("n"), F.min("id").alias("id"))
        .withColumn("ticker", explode(split_tags("tickers")))
        .join(known_tickers, "ticker", "left")
        .filter(is_unknown | is_unpriced)
        .groupBy("id", "n")
        .agg(
            bool_or(is_unknown).alias("unknown_tag"),
            bool_or(is_unpriced).alias("tag_without_prices"),
        )
    )


def _summarize_checks(
    df: DataFrame, checks: dict[str, Column], weight: Column | int = 1
) -> DataFrame:
    """Return one summary row per check in a single pass. Each failing row counts as `weight` failures."""
    check_stats = [
        struct(
            lit(name).alias("fault"),
            count("*").alias("n_checked"),
            total(when(is_failure, weight)).alias("n_failed"),
            F.min(when(is_failure, col("id"))).alias("first_id"),
        )
        for name, is_failure in checks.items()
    ]
    return df.agg(array(*check_stats).alias("tallies")).select(inline_outer("tallies"))
