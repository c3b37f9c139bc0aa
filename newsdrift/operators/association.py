"""Correlations and linear regressions of returns on sentiment. All functions take the model dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    regr_count,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    try_divide,
    when,
)

from newsdrift.functions.aggregates import (
    MIN_PAIRS,
    correlation,
    is_correlatable,
    fraction_where,
    round_statistic,
)
from newsdrift.functions.scores import LABELS, to_basis_points, sentiment_label
from newsdrift.functions.times import to_month
from newsdrift.operators.horizons import (
    fill_missing_groups,
    get_horizons,
    get_complete_outcomes,
    unpivot_horizons,
)
from newsdrift.operators.ranks import (
    centered_rank,
    with_ranks,
    with_low_cardinality_ranks,
)
from newsdrift.scratch import materialize

LINE_POINTS = 100


def summarize_dataset(model: DataFrame) -> DataFrame:
    """Return one row with the dataset's size, time range, correlation per horizon and label counts.

    Metrics that depend on a missing column are omitted.
    """
    metrics = {"n_rows": count("*")}
    if "ticker" in model.columns:
        metrics["n_tickers"] = count_distinct("ticker")
    if "published_at" in model.columns:
        metrics |= {
            "first_published": F.min("published_at"),
            "last_published": F.max("published_at"),
        }
    for days in get_horizons(model):
        metrics[f"n_{days}d"] = regr_count(f"ret_{days}d", "sentiment")
        metrics[f"corr_{days}d"] = correlation(col("sentiment"), col(f"ret_{days}d"))
    for label in LABELS:
        metrics[f"n_{label.lower()}"] = count_if(sentiment_label() == label)
    return model.agg(*(metric.alias(name) for name, metric in metrics.items()))


def fitted_lines(model: DataFrame, points: int = LINE_POINTS) -> DataFrame:
    """Regress each horizon's return on sentiment and return the line as evenly spaced points over the observed range."""
    lines = (
        get_complete_outcomes(model)
        .groupBy("horizon")
        .agg(
            count("*").alias("n"),
            regr_slope("forward_return", "sentiment").alias("slope"),
            regr_intercept("forward_return", "sentiment").alias("intercept"),
            F.min("sentiment").alias("least"),
            F.max("sentiment").alias("greatest"),
        )
        .filter(col("least") < col("greatest"))
    )
    fraction = col("point_no") / (points - 1)
    return (
        lines.withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .withColumn("x", col("least") * (1 - fraction) + col("greatest") * fraction)
        .withColumn("y", col("slope") * col("x") + col("intercept"))
        .select("horizon", "point_no", "n", "slope", "intercept", "x", "y")
    )


def correlations_by_ticker(model: DataFrame) -> DataFrame:
    """Compute the correlation and slope of return on sentiment for each ticker and horizon."""
    x, y = col("sentiment"), col("forward_return")
    return (
        unpivot_horizons(model)
        .groupBy("ticker", "horizon")
        .agg(
            regr_count(y, x).alias("n"),
            round_statistic(correlation(x, y)).alias("correlation"),
            round_statistic(when(is_correlatable(x, y), regr_slope(y, x))).alias(
                "slope"
            ),
        )
    )


def signal_by_source(model: DataFrame) -> DataFrame:
    """Compute mean sentiment, next-day correlation and hit rate per `source`, by month and overall ('all')."""
    x, y = col("sentiment"), col("ret_1d")
    same_sign = when((x != 0) & (y != 0), (x > 0) == (y > 0))
    return (
        model.withColumn(
            "news_month", explode(array(to_month("published_at"), lit("all")))
        )
        .groupBy("source", "news_month")
        .agg(
            count("*").alias("n"),
            round_statistic(avg(x)).alias("mean_sentiment"),
            round_statistic(correlation(x, y)).alias("correlation"),
            fraction_where(same_sign).alias("hit_rate"),
        )
    )


def rank_correlations(model: DataFrame) -> DataFrame:
    """Compute the exact Spearman correlation for each horizon, using average ranks for ties.

    Sentiment ranks are pre-aggregated per distinct return before the returns are ranked, which avoids joining
    the return ranks back to the rows.
    """
    return_cols = [f"ret_{days}d" for days in get_horizons(model)]
    pairs = get_complete_outcomes(
        materialize(model.select("sentiment", *return_cols))
    ).withColumn("score", to_basis_points())
    score_counts = pairs.groupBy("horizon", "score").agg(count("*").alias("n"))
    score_ranks = with_low_cardinality_ranks(score_counts, ["horizon"], "score").select(
        "horizon", "score", centered_rank().alias("x")
    )
    by_return = (
        # Safe to broadcast: there are at most 20,001 distinct scores per horizon.
        pairs.join(broadcast(score_ranks), ["horizon", "score"])
        .groupBy("horizon", "forward_return")
        .agg(
            count("*").alias("n"),
            F.sum("x").alias("x_sum"),
            F.sum(col("x") ** 2).alias("x_squares"),
        )
    )
    y = centered_rank()
    denominator = sqrt(F.sum("x_squares") * F.sum(col("n") * y * y))
    coefficient = when(
        F.sum("n") >= MIN_PAIRS, try_divide(F.sum(col("x_sum") * y), denominator)
    )
    summary = (
        with_ranks(by_return, ["horizon"], "forward_return")
        .groupBy("horizon")
        .agg(F.sum("n").alias("n"), coefficient.alias("rank_correlation"))
    )
    return fill_missing_groups(summary, get_horizons(model))
