"""Test whether sentiment predicts returns after controlling for day fixed effects and the stock's prior return."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    expr,
    lag,
    lit,
    max_by,
    sqrt,
    struct,
    when,
)

from newsdrift.functions.numbers import is_finite, relative_change
from newsdrift.functions.times import to_month
from newsdrift.operators.horizons import get_complete_outcomes
from newsdrift.operators.returns import forward_returns, filter_valid_bars
from newsdrift.schemas import HORIZONS

MIN_DAYS = 3

# Regressors whose squared correlation is within this tolerance of 1 are collinear and have no unique coefficients.
_COLLINEARITY_TOLERANCE = 1e-12


def with_prior_return(prices: DataFrame) -> DataFrame:
    """Return the valid bars with `prior`, the return since the ticker's previous bar.

    Each window partition holds at most one month of a ticker's bars; a join supplies the previous month's last close.
    """
    bars = filter_valid_bars(prices).select(
        "ticker", "date", "close", to_month("date").alias("month")
    )
    month_end_closes = bars.groupBy("ticker", "month").agg(
        max_by("close", "date").alias("carried")
    )
    prev_month_closes = month_end_closes.withColumn(
        "carried", lag("carried").over(Window.partitionBy("ticker").orderBy("month"))
    )
    prev_close = coalesce(
        lag("close").over(Window.partitionBy("ticker", "month").orderBy("date")),
        "carried",
    )
    return bars.join(prev_month_closes, ["ticker", "month"]).withColumn(
        "prior", relative_change(prev_close, col("close"))
    )


def regress_with_controls(scored_tags: DataFrame, prices: DataFrame) -> DataFrame:
    """Fit an OLS regression of returns on sentiment and prior return for each horizon, with day fixed effects.

    Standard errors are clustered by day, since same-day articles share common shocks. Coefficients and standard
    errors both derive from each day's centered cross-product sums, so the examples are scanned once. Estimates
    are null if there are fewer than `MIN_DAYS` days or no unique solution.
    """
    examples = get_complete_outcomes(
        forward_returns(scored_tags, with_prior_return(prices), fields=["prior"])
    )
    terms = {"s": "sentiment", "p": "before.prior", "r": "forward_return"}
    cross_products = {
        a + b: covar_pop(terms[a], terms[b]) * count("*")
        for a, b in ("ss", "sp", "pp", "sr", "pr")
    }
    by_day = examples.filter(col("before.prior").isNotNull()).groupBy("horizon", "day")
    by_day = by_day.agg(
        count("*").alias("n"),
        *(product.alias(name) for name, product in cross_products.items()),
    )

    # Each window partition holds only one row per calendar day.
    ss, sp, pp, sr, pr = (
        F.sum(name).over(Window.partitionBy("horizon")) for name in cross_products
    )
    determinant = when(
        ss * pp - sp * sp > _COLLINEARITY_TOLERANCE * ss * pp, ss * pp - sp * sp
    )

    def solve_normal_equations(sentiment_rhs: Column, prior_rhs: Column) -> Column:
        sentiment = pp * sentiment_rhs - sp * prior_rhs
        prior = ss * prior_rhs - sp * sentiment_rhs
        return struct(
            (sentiment / determinant).alias("sentiment"),
            (prior / determinant).alias("prior"),
        )

    residual_products = expr("sr - fit.sentiment * ss - fit.prior * sp"), expr(
        "pr - fit.sentiment * sp - fit.prior * pp"
    )
    influences = by_day.withColumn("fit", solve_normal_equations(sr, pr)).withColumn(
        "influence", solve_normal_equations(*residual_products)
    )

    def null_if_undefined(estimate: Column) -> Column:
        return when((count("*") >= MIN_DAYS) & is_finite(estimate), estimate)

    agg_exprs = [F.sum("n").alias("n"), count("*").alias("n_days")]
    for name in ("sentiment", "prior"):
        std_error = sqrt(F.sum(col(f"influence.{name}") ** 2))
        agg_exprs += [
            null_if_undefined(F.max(f"fit.{name}")).alias(f"{name}_coef"),
            null_if_undefined(std_error).alias(f"{name}_se"),
        ]
    horizons = prices.sparkSession.range(1).select(
        explode(lit(list(HORIZONS))).alias("horizon")
    )
    return horizons.join(
        influences.groupBy("horizon").agg(*agg_exprs), "horizon", "left"
    ).fillna(0, ["n", "n_days"])
