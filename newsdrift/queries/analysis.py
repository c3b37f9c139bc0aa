"""Statistical analysis of the relationship between sentiment and returns."""

from pyspark.sql import DataFrame, SparkSession

from newsdrift.operators import (
    association,
    classification,
    controls,
    distributions,
    market,
)
from newsdrift.plans.analysis import analyze
from newsdrift.queries.trial import ScratchStore
from newsdrift.queries.views import model, build_scored_tags
from newsdrift.sources.inputs import load


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the persisted model dataset: size, time range, correlations and label counts."""
    scratch = ScratchStore(spark, data_dir)
    scratch.build_datasets()
    return analyze(spark, scratch.store, scratch.output("charts"))


def sentiment_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative, neutral and positive rows in the model dataset."""
    return distributions.label_counts(model(spark, data_dir))


def mean_return_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean returns per sentiment label, with 95% confidence intervals."""
    return distributions.means_by_label(model(spark, data_dir))


def bootstrap_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for mean returns per label, clustered by day."""
    return distributions.bootstrap_by_day(model(spark, data_dir))


def return_box_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of returns per label and horizon."""
    return distributions.boxes_by_label(model(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail percentiles of returns per label and horizon."""
    return distributions.approximate_percentiles(model(spark, data_dir))


def sentiment_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return and the fraction of positive returns per sentiment decile."""
    return distributions.returns_by_decile(model(spark, data_dir))


def scatter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (sentiment, return) pairs for each horizon."""
    return distributions.scatter_points(model(spark, data_dir))


def scatter_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin (sentiment, return) pairs into a 2D histogram."""
    return distributions.scatter_grid(model(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1000 pairs per label and horizon for plotting."""
    return distributions.sample_points(model(spark, data_dir, repeats=False))


def fit_line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points for plotting the least-squares fit of return on sentiment for each horizon."""
    return association.fitted_lines(model(spark, data_dir))


def rank_correlation_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rank correlation of sentiment and return, which is robust to bad ticks and stock splits."""
    return association.rank_correlations(model(spark, data_dir))


def correlation_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and regression slope of return on sentiment per ticker and horizon."""
    return association.correlations_by_ticker(model(spark, data_dir))


def source_signal_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's sentiment and how well it predicts next-day returns, per month and overall."""
    return association.signal_by_source(model(spark, data_dir))


def sentiment_auc_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate raw sentiment as a predictor of return direction: confusion matrix, accuracy and AUC."""
    return classification.evaluate_sentiment(model(spark, data_dir))


def sentiment_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of sentiment against next-day direction, for threshold selection."""
    return classification.roc_curve(model(spark, data_dir))


def event_study_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-adjusted returns per label from five trading days before publication to five days after."""
    return market.event_study(
        model(spark, data_dir, repeats=False), load(spark, data_dir, "prices")
    )


def sentiment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily backtest results for buying on positive and selling on negative news, without look-ahead bias."""
    return market.backtest(
        build_scored_tags(spark, data_dir), load(spark, data_dir, "prices")
    )


def sentiment_regression_with_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress returns on sentiment, controlling for the day's market return and the stock's lagged return."""
    return controls.regress_with_controls(
        build_scored_tags(spark, data_dir), load(spark, data_dir, "prices")
    )


def unusual_moves_with_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unusually large daily price moves with the surrounding news, to identify gaps in feed coverage."""
    return market.detect_unusual_moves(
        build_scored_tags(spark, data_dir), load(spark, data_dir, "prices")
    )
