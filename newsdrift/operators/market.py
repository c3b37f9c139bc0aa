"""Market analytics over the trading calendar.

News and bars are aggregated to one row per ticker and day before any window function is applied, so window
partition size is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    signum,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from newsdrift.functions.aggregates import total
from newsdrift.functions.numbers import is_finite, relative_change
from newsdrift.functions.scores import sentiment_label
from newsdrift.functions.times import to_day
from newsdrift.operators.asof import forward_fill
from newsdrift.operators.news_flow import mean_sentiment, sentiment_aggregates
from newsdrift.operators.returns import daily_closes, forward_returns


def sentiment_panel(
    scored_tags: DataFrame, prices: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Return news metrics for the preceding `lookback_days` and the next trading day's return, per ticker and day."""
    close = col("close")
    next_close = lead(close).over(Window.partitionBy("ticker").orderBy("day"))
    trading_days = daily_closes(prices).withColumn(
        "next_return", relative_change(close, next_close)
    )
    news_days = scored_tags.groupBy("ticker", "day").agg(*sentiment_aggregates())

    lookback_window = (
        Window.partitionBy("ticker")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    n_articles = F.sum("n_articles").over(lookback_window)
    return (
        trading_days.unionByName(news_days, allowMissingColumns=True)
        .select(
            "ticker",
            col("day").alias("trading_day"),
            close,
            "next_return",
            coalesce(n_articles, lit(0)).alias(f"n_articles_{lookback_days}d"),
            mean_sentiment(
                F.sum("sentiment_bp").over(lookback_window), n_articles
            ).alias(f"mean_sentiment_{lookback_days}d"),
        )
        .filter(close.isNotNull())
    )


def detect_unusual_moves(
    scored_tags: DataFrame,
    prices: DataFrame,
    window_size: int = 20,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Find daily returns whose absolute z-score exceeds `z_threshold` and attach their news metrics.

    The z-score is relative to the ticker's previous `window_size` returns. News covers the previous trading day
    through the day of the move; `n_before` counts the articles published before the day of the move.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    trailing_window = ticker_window.rowsBetween(-window_size, -1)
    day_return = col("day_return")
    returns = daily_closes(prices).withColumns(
        {
            "previous_day": lag("day").over(ticker_window),
            "day_return": relative_change(
                lag("close").over(ticker_window), col("close")
            ),
        }
    )
    has_full_window = count("*").over(trailing_window) == window_size
    has_variance = F.min(day_return).over(trailing_window) < F.max(day_return).over(
        trailing_window
    )
    z_score = try_divide(
        day_return - avg(day_return).over(trailing_window),
        stddev_samp(day_return).over(trailing_window),
    )
    scored = returns.dropna(subset=["day_return"]).withColumn(
        "z_score", when(has_full_window & has_variance, z_score)
    )
    moves = scored.filter(F.abs(F.round("z_score", 9)) > z_threshold).select(
        "ticker",
        col("day").alias("trading_day"),
        "previous_day",
        "day_return",
        "z_score",
    )
    # Join fan-out is bounded: each calendar day belongs to at most two moves per ticker.
    move_days = moves.withColumn(
        "day", explode(sequence("previous_day", "trading_day"))
    )
    return (
        move_days.join(
            scored_tags.groupBy("ticker", "day").agg(*sentiment_aggregates()),
            ["ticker", "day"],
            "left",
        )
        .groupBy(*moves.columns)
        .agg(
            total("n_articles").alias("n_articles"),
            total(when(col("day") < col("trading_day"), col("n_articles"))).alias(
                "n_before"
            ),
            mean_sentiment(F.sum("sentiment_bp"), F.sum("n_articles")).alias(
                "mean_sentiment"
            ),
        )
    )


def abnormal_returns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's daily return minus the mean return of all tickers on that trading `day`."""
    previous_close = lag("close").over(Window.partitionBy("ticker").orderBy("day"))
    daily_returns = daily_closes(prices).withColumn(
        "own", relative_change(previous_close, col("close"))
    )
    market_returns = daily_returns.groupBy("day").agg(avg("own").alias("market"))
    # Safe to broadcast: at most one market return per calendar day.
    return daily_returns.join(broadcast(market_returns), "day").select(
        "ticker", "day", (col("own") - col("market")).alias("abnormal")
    )


def event_study(events: DataFrame, prices: DataFrame, max_offset: int = 5) -> DataFrame:
    """Compute mean and cumulative abnormal returns by label, within +/- `max_offset` trading days of the news."""
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    return_path = array(
        *(
            lead("abnormal", offset).over(ticker_window)
            for offset in range(-max_offset, max_offset + 1)
        )
    )
    return_paths = abnormal_returns(prices).select(
        "ticker", "day", return_path.alias("path")
    )
    event_days = events.groupBy("ticker", "day", sentiment_label().alias("label")).agg(
        count("*").alias("n")
    )

    cumulative_window = Window.partitionBy("label").orderBy("day_offset")
    return (
        forward_fill(event_days, return_paths)
        .select("label", "n", posexplode("latest.path").alias("position", "abnormal"))
        .filter(col("abnormal").isNotNull())
        .groupBy("label", (col("position") - max_offset).alias("day_offset"))
        .agg(
            F.sum("n").alias("n"),
            (F.sum(col("n") * col("abnormal")) / F.sum("n")).alias("mean_abnormal"),
        )
        .withColumn(
            "cumulative_abnormal", F.sum("mean_abnormal").over(cumulative_window)
        )
    )


def backtest(scored_tags: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute daily results of trading the first bar after news from open to close, following majority sentiment."""
    trades = (
        forward_returns(scored_tags, prices, fields=["open"])
        .groupBy("ticker", "after_1.date", "after_1.open", "after_1.close")
        .agg(signum(F.sum(signum("sentiment"))).alias("side"))
        .filter((col("side") != 0) & is_finite("open") & (col("open") > 0))
    )
    trade_days = trades.groupBy(to_day("date").alias("trade_day")).agg(
        count_if(col("side") > 0).alias("n_long"),
        count_if(col("side") < 0).alias("n_short"),
        avg(col("side") * relative_change(col("open"), col("close"))).alias(
            "day_return"
        ),
    )
    cumulative_window = Window.orderBy("trade_day")
    peak = greatest(F.max("cumulative_return").over(cumulative_window), lit(0.0))
    cumulative_returns = trade_days.withColumn(
        "cumulative_return", F.sum("day_return").over(cumulative_window)
    )
    return cumulative_returns.withColumn("drawdown", peak - col("cumulative_return"))


def missing_market_days(prices: DataFrame) -> DataFrame:
    """Find gaps within each ticker's history: consecutive trading days on which only other tickers have bars."""
    bar_days = prices.select("ticker", to_day("date").alias("day"))
    calendar_window = Window.orderBy("day")
    calendar = (
        bar_days.select("day")
        .distinct()
        .select(
            "day",
            row_number().over(calendar_window).alias("day_no"),
            lag("day").over(calendar_window).alias("day_before"),
            lead("day").over(calendar_window).alias("day_after"),
        )
    )
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    return (
        bar_days.distinct()
        # Safe to broadcast: at most one row per calendar day.
        .join(broadcast(calendar), "day")
        .select(
            "ticker",
            lag("day_after").over(ticker_window).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (col("day_no") - lag("day_no").over(ticker_window) - 1)
            .cast("bigint")
            .alias("n_days"),
        )
        .filter(col("n_days") > 0)
    )


def gaps_with_news(tags: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each gap from `missing_market_days` with the number of the ticker's articles published during it."""
    gaps = missing_market_days(prices).select(
        "ticker",
        col("gap_start").alias("day"),
        struct("gap_start", "gap_end", "n_days").alias("gap"),
    )
    news_days = tags.groupBy("ticker", "day").agg(count("*").alias("n"))
    latest_gap = last("gap", ignorenulls=True).over(
        Window.partitionBy("ticker").orderBy("day")
    )
    return (
        gaps.unionByName(news_days, allowMissingColumns=True)
        .withColumn("gap", latest_gap)
        .filter(col("day") <= col("gap.gap_end"))
        .groupBy("ticker", "gap.gap_start", "gap.gap_end", "gap.n_days")
        .agg(total("n").alias("n_articles"))
    )
