"""News volume and sentiment aggregations by ticker, source and period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from newsdrift.functions.aggregates import round_statistic
from newsdrift.functions.scores import STEPS_PER_UNIT, to_basis_points
from newsdrift.functions.tags import split_tags
from newsdrift.functions.times import to_month
from newsdrift.operators.tags import explode_tags

# HyperLogLog sketches with 2^15 buckets estimate a distinct count with a standard error of 0.6%.
_SKETCH_BITS = 15


def sentiment_aggregates() -> list[Column]:
    """Return aggregate expressions for scored rows. All are integers, so they sum exactly across batches."""
    return [
        count("*").alias("n_articles"),
        count_if(col("sentiment") > 0).alias("n_positive"),
        count_if(col("sentiment") < 0).alias("n_negative"),
        F.sum(to_basis_points()).alias("sentiment_bp"),
    ]


def mean_sentiment(
    sentiment_bp: Column | str = "sentiment_bp", n_articles: Column | str = "n_articles"
) -> Column:
    """Compute the mean sentiment from the output of `sentiment_aggregates`."""
    return round_statistic(try_divide(sentiment_bp, n_articles) / STEPS_PER_UNIT)


def aggregate_daily_sentiment(scored_tags: DataFrame) -> DataFrame:
    """Aggregate article counts, source counts and sentiment for each ticker and day with news."""
    return (
        scored_tags.groupBy("ticker", col("day").alias("news_day"))
        .agg(*sentiment_aggregates(), count_distinct("source").alias("n_sources"))
        .withColumn("mean_sentiment", mean_sentiment())
        .drop("sentiment_bp")
    )


def aggregate_sliding_sentiment(
    scored_tags: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Compute `sentiment_aggregates` per ticker over sliding windows of publication time."""
    window = F.window("published_at", window_duration, slide_duration)
    return scored_tags.groupBy("ticker", window["start"].alias("window_start")).agg(
        *sentiment_aggregates()
    )


def latest_per_ticker(tags: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the latest `top_n` tag rows per ticker, ranked in `place`. Each task shuffles only its local top N."""
    recency_window = Window.partitionBy("ticker").orderBy(
        desc("published_at"), "article_id"
    )
    return tags.withColumn("place", row_number().over(recency_window)).filter(
        col("place") <= top_n
    )


def top_tickers_per_month(articles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` tickers by article count, with the month's total mentions across all tickers.

    A counter per ticker and month takes no more space than a sketch would, so `approx_count` is exact.
    """
    counts = (
        explode_tags(articles.filter(col("published_at").isNotNull()))
        .groupBy(to_month("published_at").alias("news_month"), "ticker")
        .agg(count("*").alias("approx_count"))
    )
    totals = counts.groupBy("news_month").agg(F.sum("approx_count").alias("n_mentions"))
    rank_window = Window.partitionBy("news_month").orderBy(
        desc("approx_count"), "ticker"
    )
    return (
        counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(totals, "news_month")
        .select("news_month", "place", "ticker", "approx_count", "n_mentions")
    )


def approx_distinct_by_source(articles: DataFrame) -> DataFrame:
    """Estimate distinct ticker and title counts for each source, per month and across 'all' months.

    The articles are scanned once; the overall estimates come from merging the monthly sketches.
    """
    tags = articles.filter(col("published_at").isNotNull()).select(
        "source",
        to_month("published_at").alias("news_month"),
        when(col("title") != "", xxhash64("title")).alias("title_hash"),
        posexplode_outer(split_tags("tickers")).alias("position", "ticker"),
    )
    monthly_sketches = tags.groupBy("source", "news_month").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_articles"),
        hll_sketch_agg("ticker", _SKETCH_BITS).alias("tickers"),
        hll_sketch_agg("title_hash", _SKETCH_BITS).alias("titles"),
    )
    return (
        monthly_sketches.withColumn(
            "news_month", explode(array("news_month", lit("all")))
        )
        .groupBy("source", "news_month")
        .agg(
            F.sum("n_articles").alias("n_articles"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("approx_tickers"),
            hll_sketch_estimate(hll_union_agg("titles")).alias("approx_titles"),
        )
    )
