"""Distributions of returns after negative, neutral and positive news. All functions take the model dataset."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    sqrt,
    stddev_samp,
    when,
)

from newsdrift.functions.draws import SEED, deterministic_uniform
from newsdrift.functions.scores import sentiment_label
from newsdrift.functions.times import to_day
from newsdrift.operators.horizons import (
    HORIZON_AND_LABEL,
    fill_missing_groups,
    get_horizons,
    get_complete_outcomes,
    unpivot_horizons,
    went_up,
)
from newsdrift.operators.ranks import quantile, with_ranks, with_low_cardinality_ranks
from newsdrift.scratch import materialize

# The z-score for a 95% confidence interval, and the maximum box plot whisker length in interquartile ranges.
Z_95 = 1.96
WHISKER_IQR_MULTIPLIER = 1.5

PERCENTILES = [1, 5, 25, 50, 75, 95, 99]
MAX_RETURN_CELL = 50


def label_counts(model: DataFrame) -> DataFrame:
    """Count rows per sentiment label, ordered by descending count."""
    counts = model.groupBy(sentiment_label().alias("label")).agg(count("*").alias("n"))
    return counts.orderBy(desc("n"), "label")


def means_by_label(model: DataFrame) -> DataFrame:
    """Compute the mean return and its 95% confidence interval half-width per horizon and label."""
    standard_error = stddev_samp("forward_return") / sqrt(count("*"))
    means = (
        get_complete_outcomes(model)
        .groupBy(*HORIZON_AND_LABEL)
        .agg(
            count("*").alias("n"),
            avg("forward_return").alias("mean_return"),
            (Z_95 * standard_error).alias("ci_half_width"),
        )
    )
    return fill_missing_groups(means, get_horizons(model))


def boxes_by_label(model: DataFrame) -> DataFrame:
    """Compute exact quartiles and whiskers per horizon and label. Null sentiment is treated as neutral."""
    value = col("forward_return")
    q1 = col("q1")
    q3 = col("q3")
    counts = (
        unpivot_horizons(model)
        .filter(value.isNotNull())
        .groupBy(*HORIZON_AND_LABEL, value)
        .agg(count("*").alias("n"))
    )
    ranked = with_ranks(counts, HORIZON_AND_LABEL, "forward_return")
    quartiles = ranked.groupBy(*HORIZON_AND_LABEL).agg(
        F.sum("n").alias("n"),
        quantile("forward_return", 0.25).alias("q1"),
        quantile("forward_return", 0.5).alias("median"),
        quantile("forward_return", 0.75).alias("q3"),
    )
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    box_stats = (
        ranked.select(*HORIZON_AND_LABEL, value)
        # Safe to broadcast: one row per horizon and label.
        .join(broadcast(quartiles), HORIZON_AND_LABEL)
        .groupBy(*quartiles.columns)
        .agg(
            least(q1, F.min(when(value >= q1 - max_whisker_length, value))).alias(
                "whisker_low"
            ),
            greatest(q3, F.max(when(value <= q3 + max_whisker_length, value))).alias(
                "whisker_high"
            ),
        )
    )
    return fill_missing_groups(box_stats, get_horizons(model))


def approximate_percentiles(model: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate quartiles and tail percentiles per horizon and label in one pass, using a mergeable sketch."""
    estimates = percentile_approx(
        "forward_return", [pct / 100 for pct in PERCENTILES], round(1 / rank_error)
    )
    return (
        get_complete_outcomes(model)
        .groupBy(*HORIZON_AND_LABEL)
        .agg(
            count("*").alias("n"),
            map_from_arrays(lit(PERCENTILES), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("pct", "estimate"))
        .select(*HORIZON_AND_LABEL, "pct", "n", "estimate")
    )


def bootstrap_by_day(
    model: DataFrame, n_resamples: int = 1000, seed: int = SEED
) -> DataFrame:
    """Bootstrap confidence intervals for mean returns, clustering by day because same-day articles share returns.

    Spark aggregates each group to one total per calendar day, and only these totals are resampled.
    """

    def bootstrap_group(daily_totals: pa.Table) -> pa.Table:
        daily_totals = daily_totals.sort_by("day")
        sums = daily_totals["return_sum"].to_numpy()
        counts = daily_totals["n"].to_numpy()
        rng = np.random.default_rng(seed)
        resample_indices = (
            rng.integers(len(daily_totals), size=len(daily_totals))
            for _ in range(n_resamples)
        )
        means = np.array(
            [
                sums[indices].sum() / counts[indices].sum()
                for indices in resample_indices
            ]
        )
        stats = {
            "n": counts.sum(),
            "n_days": len(daily_totals),
            "mean_return": sums.sum() / counts.sum(),
            "std_error": means.std(ddof=1),
            "ci_low": np.quantile(means, 0.025),
            "ci_high": np.quantile(means, 0.975),
        }
        group_key = {name: daily_totals[name][:1] for name in HORIZON_AND_LABEL}
        return pa.table(group_key | {name: [value] for name, value in stats.items()})

    schema = (
        "horizon int, label string, n bigint, n_days bigint,"
        " mean_return double, std_error double, ci_low double, ci_high double"
    )
    return (
        get_complete_outcomes(model)
        .groupBy(*HORIZON_AND_LABEL, to_day("published_at").alias("day"))
        .agg(count("*").alias("n"), F.sum("forward_return").alias("return_sum"))
        .groupBy(*HORIZON_AND_LABEL)
        .applyInArrow(bootstrap_group, schema)
    )


def returns_by_decile(model: DataFrame) -> DataFrame:
    """Compute the mean return and share of positive returns per sentiment decile. Tied scores share a decile."""
    by_score = (
        get_complete_outcomes(model)
        .groupBy("horizon", "sentiment")
        .agg(
            count("*").alias("n"),
            F.sum("forward_return").alias("return_sum"),
            count_if(went_up("forward_return")).alias("n_up"),
        )
    )
    decile = expr("10 * n_below div n_total").cast("int") + 1
    return (
        with_low_cardinality_ranks(by_score, ["horizon"], "sentiment")
        .groupBy("horizon", decile.alias("decile"))
        .agg(
            F.sum("n").alias("n"),
            F.min("sentiment").alias("min_sentiment"),
            F.max("sentiment").alias("max_sentiment"),
            (F.sum("return_sum") / F.sum("n")).alias("mean_return"),
            (F.sum("n_up") / F.sum("n")).alias("share_up"),
        )
    )


def scatter_points(model: DataFrame) -> DataFrame:
    """Select all points for the scatter plots of sentiment against return."""
    return get_complete_outcomes(model).select(
        *HORIZON_AND_LABEL, "article_id", "ticker", "sentiment", "forward_return"
    )


def scatter_grid(model: DataFrame) -> DataFrame:
    """Count points in bins of 0.1 sentiment by 1% return. Outliers are clamped to the outermost bins."""
    return_pct = greatest(
        lit(-MAX_RETURN_CELL), least(lit(MAX_RETURN_CELL), col("forward_return") * 100)
    )
    scaled = {"sentiment_cell": col("sentiment") * 10, "return_cell": return_pct}
    # Round first so floating-point error cannot push a boundary value, such as 0.29 * 100, into the bin below.
    bin_cols = [
        floor(F.round(value, 9)).cast("int").alias(name)
        for name, value in scaled.items()
    ]
    return (
        get_complete_outcomes(model)
        .groupBy("horizon", *bin_cols)
        .agg(count("*").alias("n"))
    )


def sample_points(model: DataFrame, size: int = 1000, seed: int = SEED) -> DataFrame:
    """Take a deterministic stratified sample: the `size` points with the lowest random draws per horizon and label.

    To avoid sending a whole stratum to one task, only draws below a threshold are ranked. On average
    `2 * size + 200` rows pass the filter; the probability that too few pass is below 1e-40.
    """
    return_cols = [f"ret_{days}d" for days in get_horizons(model)]
    points = scatter_points(
        materialize(model.select("article_id", "ticker", "sentiment", *return_cols))
    )
    stratum_sizes = points.groupBy(*HORIZON_AND_LABEL).agg(
        count("*").alias("stratum_size")
    )
    draw_window = Window.partitionBy(*HORIZON_AND_LABEL).orderBy(
        "draw", "article_id", "ticker"
    )
    return (
        # Safe to broadcast: one row per horizon and label.
        points.join(broadcast(stratum_sizes), HORIZON_AND_LABEL)
        .withColumn(
            "draw", deterministic_uniform("horizon", "article_id", "ticker", seed=seed)
        )
        .filter(col("draw") * col("stratum_size") < 2 * size + 200)
        .withColumn("draw_no", row_number().over(draw_window))
        .filter(col("draw_no") <= size)
        .select(
            *HORIZON_AND_LABEL,
            "draw_no",
            "article_id",
            "ticker",
            "sentiment",
            "forward_return",
            "stratum_size",
        )
    )
