"""Analyze sentiment against returns and train the baseline model from the saved datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsdrift.functions.draws import SEED
from newsdrift.operators.association import fitted_lines, summarize_dataset
from newsdrift.operators.baseline import (
    TEST_FRACTION,
    fit_next_day,
    is_held_out,
    log_odds,
    target,
    with_prediction,
)
from newsdrift.operators.classification import evaluate_scores
from newsdrift.operators.distributions import boxes_by_label, means_by_label
from newsdrift.operators.horizons import direction_counts, get_horizons
from newsdrift.plans.datasets import build_model
from newsdrift.session import run_concurrently
from newsdrift.sources.inputs import read_dataset
from newsdrift.sources.table import Table

CHART_TABLES = {
    "fit_line_points": fitted_lines,
    "return_box_by_label": boxes_by_label,
    "mean_return_by_label": means_by_label,
}


def load_or_build_model(spark: SparkSession, data: str) -> DataFrame:
    """Read the model dataset in `data`, building it from the returns and sentiment datasets if it is missing."""
    try:
        return read_dataset(spark, f"{data}/model", ["sentiment"])
    except FileNotFoundError:
        build_model(
            spark,
            f"{data}/returns",
            f"{data}/sentiment",
            f"{data}/model",
            require=["sentiment"],
        )
        return read_dataset(spark, f"{data}/model")


def analyze(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Write the three chart tables to `output` and return a one-row summary.

    Only horizons whose columns exist in the dataset are included.
    """
    model_df = load_or_build_model(spark, data)

    def write_chart_table(name: str) -> None:
        Table(spark, f"{output}/{name}").replace(CHART_TABLES[name](model_df))

    if get_horizons(model_df):
        run_concurrently(
            spark, *(partial(write_chart_table, name) for name in CHART_TABLES)
        )
    return summarize_dataset(model_df)


def train_baseline(
    spark: SparkSession, data: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Fit the next-day baseline on a random training split and return its metrics on the test split.

    The predicted class and probability of every test row are written to the `predictions` table in `data`.
    """
    returns = read_dataset(spark, f"{data}/returns", ["article_id", "ticker", "ret_1d"])
    scores = read_dataset(spark, f"{data}/sentiment", ["article_id", "sentiment"])
    examples = returns.join(scores.select("article_id", "sentiment"), "article_id")
    examples = examples.select(
        "article_id", "ticker", "sentiment", "ret_1d", target()
    ).dropna()
    is_test = is_held_out("article_id", "ticker", test_share=test_share, seed=seed)

    fit = fit_next_day(examples.filter(~is_test))
    predictions = Table(spark, f"{data}/predictions")
    predictions.replace(with_prediction(examples.filter(is_test), fit))

    test_counts = direction_counts(predictions.read(), [], "ret_1d")
    return evaluate_scores(
        test_counts, [], log_odds(fit.coefficient, fit.intercept)
    ).select(
        (col("n") + fit.n).alias("n_rows"),
        (col("n_positive") + fit.n_positive).alias("n_positive"),
        lit(fit.n).cast("bigint").alias("n_train"),
        col("n").alias("n_test"),
        lit(fit.coefficient).cast("double").alias("coefficient"),
        lit(fit.intercept).cast("double").alias("intercept"),
        "accuracy",
        "auc",
    )
