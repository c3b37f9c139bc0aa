"""Mergeable moments of sentiment and return, for updating statistics incrementally without rereading a stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    regr_sxx,
    regr_sxy,
    regr_syy,
    try_divide,
    when,
)

from newsdrift.functions.aggregates import MIN_PAIRS
from newsdrift.operators.horizons import fill_missing_groups, get_complete_outcomes
from newsdrift.schemas import DOUBLE, HORIZONS, INT, LONG, build_schema

# x is the sentiment and y the return; sxx, syy and sxy are sums of products of deviations from the means.
_EXTREMES = {
    "min_x": (F.min, "x"),
    "max_x": (F.max, "x"),
    "min_y": (F.min, "y"),
    "max_y": (F.max, "y"),
}
_MEANS = {"x": "mean_sentiment", "y": "mean_return"}

STATISTICS_SCHEMA = build_schema(
    horizon=INT,
    n=LONG,
    mean_sentiment=DOUBLE,
    mean_return=DOUBLE,
    correlation=DOUBLE,
    slope=DOUBLE,
    intercept=DOUBLE,
)
STATISTICS_AND_MOMENTS_SCHEMA = build_schema(
    STATISTICS_SCHEMA, **dict.fromkeys(["sxx", "syy", "sxy", *_EXTREMES], DOUBLE)
)


def compute_moments(model_df: DataFrame) -> DataFrame:
    """Compute the moments for each horizon that has a return in the model dataset."""
    return (
        get_complete_outcomes(model_df)
        .withColumnsRenamed({"sentiment": "x", "forward_return": "y"})
        .groupBy("horizon")
        .agg(
            count("*").alias("n"),
            *(avg(variable).alias(name) for variable, name in _MEANS.items()),
            regr_sxx("y", "x").alias("sxx"),
            regr_syy("y", "x").alias("syy"),
            regr_sxy("y", "x").alias("sxy"),
            *(
                agg_func(variable).alias(name)
                for name, (agg_func, variable) in _EXTREMES.items()
            ),
        )
    )


def pool_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge partial moments into overall moments per horizon (Chan, Golub and LeVeque, 1979)."""
    n = col("n")
    horizon_window = Window.partitionBy("horizon")
    mean_deltas = {
        f"d{variable}": col(mean)
        - F.sum(n * col(mean)).over(horizon_window) / F.sum(n).over(horizon_window)
        for variable, mean in _MEANS.items()
    }
    return (
        partial_moments.withColumns(mean_deltas)
        .groupBy("horizon")
        .agg(
            F.sum(n).alias("n"),
            *(
                (F.sum(n * col(mean)) / F.sum(n)).alias(mean)
                for mean in _MEANS.values()
            ),
            expr("sum(sxx + n * dx * dx)").alias("sxx"),
            expr("sum(syy + n * dy * dy)").alias("syy"),
            expr("sum(sxy + n * dx * dy)").alias("sxy"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in _EXTREMES.items()),
        )
    )


def with_fitted_line(moments: DataFrame) -> DataFrame:
    """Add `correlation`, `slope` and `intercept`; null if there are too few rows or either variable is constant."""
    is_defined = (col("n") >= MIN_PAIRS) & expr("min_x < max_x AND min_y < max_y")
    slope = when(is_defined, try_divide("sxy", "sxx"))
    return moments.withColumns(
        {
            "correlation": when(is_defined, try_divide("sxy", expr("sqrt(sxx * syy)"))),
            "slope": slope,
            "intercept": col("mean_return") - slope * col("mean_sentiment"),
        }
    )


def statistics_by_horizon(fitted: DataFrame) -> DataFrame:
    """Return the statistics without the moment columns, with a row for every horizon."""
    return fill_missing_groups(fitted.select(*STATISTICS_SCHEMA.names), list(HORIZONS))
