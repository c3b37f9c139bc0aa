"""Logistic regression baseline that predicts the probability of a positive return from sentiment alone.

Training minimizes the total logistic loss plus an L2 penalty of half the squared coefficient. `direction_counts`
are sufficient statistics for this objective, so Spark scans the data once and then fits each group (at most 20,001
count rows) to convergence within a single task. Any number of groups can be fitted in parallel.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    explode,
    lead,
    lit,
)

from newsdrift.functions.draws import SEED, deterministic_uniform
from newsdrift.functions.numbers import relative_change
from newsdrift.functions.times import to_month
from newsdrift.operators.classification import evaluate_scores
from newsdrift.operators.horizons import (
    direction_counts,
    fill_missing_groups,
    get_horizons,
    get_complete_outcomes,
    went_up,
)
from newsdrift.operators.returns import closes_around
from newsdrift.schemas import DOUBLE, LONG, build_schema
from newsdrift.scratch import materialize

TEST_FRACTION = 0.3

_FIT_SCHEMA = build_schema(
    n=LONG, n_positive=LONG, coefficient=DOUBLE, intercept=DOUBLE, objective=DOUBLE
)
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-9


class BaselineFit(NamedTuple):
    """A fitted baseline. The last three fields are None if the training data lacks either class."""

    n: int = 0
    n_positive: int = 0
    coefficient: float | None = None
    intercept: float | None = None
    objective: float | None = None


def fit_groups(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return `n`, `n_positive` and the fit for each group of `direction_counts`. The fit is null if a class is missing."""

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("sentiment")
        sentiment, n, n_positive = (
            group[name].to_numpy() for name in ("sentiment", "n", "n_positive")
        )
        solution = (
            _minimize_logistic_loss(sentiment, n, n_positive)
            if 0 < n_positive.sum() < n.sum()
            else [None] * 3
        )
        fit_columns = [
            [n.sum()],
            [n_positive.sum()],
            *(pa.array([value], pa.float64()) for value in solution),
        ]
        return pa.table(
            [group[name][:1] for name in group_cols] + fit_columns,
            names=group_cols + _FIT_SCHEMA.names,
        )

    return counts.groupBy(*group_cols).applyInArrow(
        fit_group,
        build_schema(counts.select(*group_cols).schema.toNullable(), _FIT_SCHEMA),
    )


def fit_by_horizon(model: DataFrame) -> DataFrame:
    """Fit a baseline for each horizon on all rows."""
    counts = direction_counts(
        get_complete_outcomes(model), ["horizon"], "forward_return"
    )
    return fill_missing_groups(fit_groups(counts, ["horizon"]), get_horizons(model))


def fit_by_ticker(model: DataFrame) -> DataFrame:
    """Fit a separate next-day baseline on each ticker's rows."""
    return fit_groups(direction_counts(model, ["ticker"], "ret_1d"), ["ticker"])


def fit_next_day(examples: DataFrame) -> BaselineFit:
    """Fit a single next-day baseline on all examples."""
    fits = fit_groups(direction_counts(examples, [], "ret_1d"), []).collect()
    return BaselineFit(*fits[0]) if fits else BaselineFit()


def log_odds(
    coefficient: Column | float | None, intercept: Column | float | None
) -> Column:
    """Return the baseline's log-odds of a positive return given the row's sentiment."""
    return lit(coefficient) * col("sentiment") + lit(intercept)


def with_prediction(df: DataFrame, fit: BaselineFit) -> DataFrame:
    """Add the baseline's `probability` of a positive return and the `predicted` class."""
    with_probability = df.withColumn(
        "probability", 1 / (1 + exp(-log_odds(fit.coefficient, fit.intercept)))
    )
    return with_probability.withColumn(
        "predicted", (col("probability") > 0.5).cast("int")
    )


def target() -> Column:
    """Return the target label: 1 for a positive next-day return, otherwise 0."""
    return went_up("ret_1d").cast("int").alias("target")


def is_held_out(
    *key_cols: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return whether the row's key is in the test set. The assignment is stable as other rows are added or removed."""
    return deterministic_uniform(*key_cols, seed=seed) < test_share


def split_articles(
    model: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Deduplicate examples and assign them to train or test, keeping all tickers of an article in the same split."""
    is_test = is_held_out("article_id", test_share=test_share, seed=seed)
    return (
        model.groupBy("article_id", "ticker", "sentiment", target())
        .agg(count("*").alias("n_rows"))
        .select(
            "article_id",
            "ticker",
            "n_rows",
            "sentiment",
            "target",
            is_test.alias("is_test"),
        )
    )


def predict_pending(scored_tags: DataFrame, prices: DataFrame) -> DataFrame:
    """Fit on tag rows with a known next close, and predict for rows that are missing only the next close."""
    next_day_return = relative_change(col("p0_close"), col("p1_close"))
    examples = materialize(
        closes_around(scored_tags, prices)
        .filter(col("p0_close") != 0)
        .select("article_id", "ticker", "sentiment", next_day_return.alias("ret_1d"))
    )
    pending = examples.filter(col("ret_1d").isNull()).drop("ret_1d").distinct()
    return with_prediction(
        pending, fit_next_day(examples.filter(col("ret_1d").isNotNull()))
    )


def walk_forward(model: DataFrame) -> DataFrame:
    """Run walk-forward validation: for each month, fit on outcomes known before it began and evaluate on that month."""
    with_months = model.withColumns(
        {"test_month": to_month("published_at"), "known_in": to_month("p1_date")}
    )
    counts = materialize(
        direction_counts(with_months, ["test_month", "known_in"], "ret_1d")
    )
    fits = fit_groups(_cumulative_training_counts(counts), ["test_month"]).select(
        "test_month", col("n").alias("n_train"), "coefficient", "intercept"
    )
    # Safe to broadcast: there is one fit per calendar month.
    test_counts = counts.join(broadcast(fits), "test_month", "left").fillna(
        0, ["n_train"]
    )
    return (
        evaluate_scores(
            test_counts, fits.columns, log_odds(col("coefficient"), col("intercept"))
        )
        .withColumnRenamed("n", "n_test")
        .select(
            "test_month",
            "n_train",
            "n_test",
            "coefficient",
            "intercept",
            "log_loss",
            "accuracy",
            "auc",
        )
    )


def _cumulative_training_counts(counts: DataFrame) -> DataFrame:
    """For each test month, return the cumulative counts per score of the outcomes known before that month."""
    test_months = counts.agg(collect_set("test_month")).scalar()
    score_window = Window.partitionBy("sentiment").orderBy("known_in")
    cumulative_counts = (
        counts.groupBy("sentiment", "known_in")
        .agg(F.sum("n").alias("n"), F.sum("n_positive").alias("n_positive"))
        .withColumns(
            {name: F.sum(name).over(score_window) for name in ("n", "n_positive")}
        )
        .withColumn("next_known_in", lead("known_in").over(score_window))
    )
    month = col("test_month")
    in_effective_range = (month > col("known_in")) & (
        month <= coalesce("next_known_in", month)
    )
    return cumulative_counts.withColumn("test_month", explode(test_months)).filter(
        in_effective_range
    )


def _minimize_logistic_loss(
    sentiment: np.ndarray, n: np.ndarray, n_positive: np.ndarray
) -> tuple[float, float, float]:
    """Run Newton's method with step halving and return the coefficient, intercept and minimized objective."""
    design = np.column_stack([sentiment, np.ones(len(sentiment))])
    penalty = np.diag([1.0, 0.0])

    def objective(weights: np.ndarray) -> float:
        logits = design @ weights
        return n @ np.logaddexp(0, logits) - n_positive @ logits + weights[0] ** 2 / 2

    weights = np.array([0.0, np.log(n_positive.sum() / (n - n_positive).sum())])
    for _ in range(_MAX_ITERATIONS):
        probability = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (n * probability - n_positive) + penalty @ weights
        step = np.linalg.solve(
            design.T * (n * probability * (1 - probability)) @ design + penalty,
            gradient,
        )
        current_objective = objective(weights)
        while (
            np.abs(step).max() > _TOLERANCE
            and objective(weights - step) > current_objective
        ):
            step /= 2
        weights -= step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights[0], weights[1], objective(weights)
