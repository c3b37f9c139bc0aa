"""Models that predict the direction of returns."""

from pyspark.sql import DataFrame, SparkSession

from newsdrift.operators import baseline, word_models
from newsdrift.plans.analysis import train_baseline
from newsdrift.plans.predictions import grade_predictions, predict_entries, train_model
from newsdrift.plans.price_loads import load_downloads
from newsdrift.queries.trial import ScratchStore
from newsdrift.queries.views import model, build_scored_tags, load_tables
from newsdrift.sources.inputs import load, read_dataset


def train_direction_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic baseline on 70% of the persisted examples and report holdout accuracy and AUC."""
    scratch = ScratchStore(spark, data_dir)
    scratch.build_datasets()
    return train_baseline(spark, scratch.store)


def split_by_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the examples 70/30 into train and test sets, with no article in both."""
    return baseline.split_articles(model(spark, data_dir))


def logistic_fit_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline to convergence on all rows for each horizon."""
    return baseline.fit_by_horizon(model(spark, data_dir))


def logistic_fit_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate next-day baseline for each ticker."""
    return baseline.fit_by_ticker(model(spark, data_dir))


def walk_forward_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run monthly walk-forward validation of the baseline, training only on outcomes known before each month."""
    return baseline.walk_forward(model(spark, data_dir))


def predict_pending_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline predictions for articles whose next close is not yet available."""
    return baseline.predict_pending(
        build_scored_tags(spark, data_dir, repeats=True),
        load(spark, data_dir, "prices"),
    )


def lexicon_word_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lexicon word's frequency and the associated next-day returns."""
    return word_models.returns_by_token(
        *load_tables(spark, data_dir, "articles", "prices", "lexicon")
    )


def fit_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a weight for each lexicon word from next-day returns and report it alongside the lexicon valence."""
    return word_models.fit_token_weights(
        *load_tables(spark, data_dir, "articles", "prices", "lexicon")
    )


def text_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return direction for the latest 90 days with a text model trained on earlier articles."""
    return word_models.predict_from_wording(model(spark, data_dir, repeats=False))


def predict_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-day direction for the tickers in the raw feed entries, using a saved and reloaded baseline."""
    return read_dataset(
        spark, _write_baseline_predictions(ScratchStore(spark, data_dir))
    )


def grade_saved_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw prices, then evaluate the saved baseline's predictions for the raw feed entries by day."""
    scratch = ScratchStore(spark, data_dir, "prices")
    predictions_path = _write_baseline_predictions(scratch)
    load_downloads(
        spark,
        scratch.input("universe"),
        scratch.input("price_downloads"),
        scratch.store,
    )
    return grade_predictions(spark, predictions_path, scratch.store)


def _write_baseline_predictions(scratch: ScratchStore) -> str:
    model_path = scratch.output("baseline")
    predictions_path = scratch.output("predictions")
    scratch.build_datasets()
    train_model(scratch.spark, scratch.store, model_path)
    input_paths = map(scratch.input, ("feeds", "feed_entries", "universe", "lexicon"))
    predict_entries(
        scratch.spark, model_path, *input_paths, scratch.data_dir, predictions_path
    )
    return predictions_path
