"""Train and save the next-day baseline, apply it to new articles, and evaluate its predictions."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode_outer, lit, zeroifnull

from newsdrift.operators.classification import evaluate_predictions_by_day
from newsdrift.operators.feeds import entries_to_articles
from newsdrift.operators.horizons import direction_counts
from newsdrift.operators.linking import with_mentioned_tickers
from newsdrift.operators.merge import first_per_key
from newsdrift.operators.sentiment import with_sentiment
from newsdrift.plans.analysis import load_or_build_model
from newsdrift.plans.loading import filter_new_keys
from newsdrift.schemas import ARTICLE_KEY, DOUBLE, FEED_ENTRIES, INT, LEXICON, LONG
from newsdrift.scratch import materialize
from newsdrift.sources.config import read_feeds, read_universe
from newsdrift.sources.inputs import read_dataset, read_input
from newsdrift.sources.models import FittedModel, load_model, save_model
from newsdrift.sources.store import article_table, price_table
from newsdrift.sources.table import Table

_TOLERANCE = 1e-12


def train_model(spark: SparkSession, data: str, model: str) -> dict:
    """Fit the next-day baseline on the full model dataset in `data` and save it as the latest version of `model`."""
    fitted_model = fit_baseline(load_or_build_model(spark, data))
    return {
        "version": save_model(spark, model, fitted_model),
        "n_train": fitted_model.n_train,
    } | _get_model_weights(fitted_model)


def predict_entries(
    spark: SparkSession,
    model: str,
    feeds: str,
    entries: str,
    universe: str,
    lexicon: str,
    store: str,
    output: str,
) -> dict:
    """Use a saved model to predict the next-day direction of each ticker mentioned in feed entries not yet ingested.

    No model is fitted, and no prices or training data are read; the store is only used to exclude existing URLs.
    Overwrites `output`. Raises FileNotFoundError before writing anything if the model is missing or incomplete.
    """
    fitted_model = load_model(spark, model)
    candidates = entries_to_articles(
        read_input(spark, entries, FEED_ENTRIES), read_feeds(spark, feeds)
    )
    new_articles = filter_new_keys(
        article_table(spark, store),
        first_per_key(candidates, ARTICLE_KEY, "arrival"),
        ARTICLE_KEY,
    )
    tagged = with_mentioned_tickers(
        new_articles, read_universe(spark, universe), use_body=False
    )
    scored = with_sentiment(tagged, read_input(spark, lexicon, LEXICON))
    # With a plain `explode`, Spark would infer a separate non-empty filter and run the mention search twice.
    mentions = scored.select(
        "url", explode_outer("mentioned").alias("ticker"), "published_at", "sentiment"
    )
    return {
        "predicted": Table(spark, output).replace(
            apply_baseline(fitted_model, mentions.dropna(subset=["ticker"]))
        )
    }


def grade_predictions(spark: SparkSession, predictions: str, store: str) -> DataFrame:
    """Evaluate the output of `predict_entries` against the stored prices to monitor daily model performance.

    Predictions whose return is not yet known are only counted, so this can be rerun after every price load.
    """
    predictions_df = read_dataset(
        spark,
        predictions,
        ["url", "ticker", "published_at", "probability", "predicted"],
    )
    return evaluate_predictions_by_day(
        predictions_df, price_table(spark, store).require().read()
    )


def fit_baseline(examples: DataFrame) -> FittedModel:
    """Fit the same model as `baseline.fit_next_day` using a Spark ML pipeline.

    The input is read once and aggregated into weights per score and class, so the solver iterates over few rows.
    """
    counts = direction_counts(
        examples.dropna(subset=["sentiment", "ret_1d"]), [], "ret_1d"
    )
    weighted_examples = counts.selectExpr(
        "sentiment", "stack(2, 1, n_positive, 0, n - n_positive) AS (label, weight)"
    )
    weighted_examples = materialize(
        weighted_examples.filter("weight > 0")
        .repartition(1)
        .sortWithinPartitions("sentiment", "label")
    )
    n_train, n_classes = weighted_examples.agg(
        zeroifnull(F.sum("weight")), count_distinct("label")
    ).first()
    if n_classes < 2:
        return FittedModel(None, n_train)
    # Spark averages the loss, so this L2 penalty equals adding half the squared coefficient to the summed loss.
    regression = LogisticRegression(
        regParam=1 / n_train, standardization=False, weightCol="weight", tol=_TOLERANCE
    )
    assembler = VectorAssembler(inputCols=["sentiment"], outputCol="features")
    return FittedModel(
        Pipeline(stages=[assembler, regression]).fit(weighted_examples), n_train
    )


def apply_baseline(model: FittedModel, df: DataFrame) -> DataFrame:
    """Add the training set size, model weights, `probability` of a gain given `sentiment`, and `predicted` class."""
    if model.pipeline:
        scored = model.pipeline.transform(df)
        probability = vector_to_array("probability")[1]
        predicted = col("prediction")
    else:
        scored = df
        probability = lit(None)
        predicted = lit(None)
    return scored.select(
        *df.columns,
        lit(model.n_train).cast(LONG).alias("n_train"),
        *(
            lit(weight).cast(DOUBLE).alias(name)
            for name, weight in _get_model_weights(model).items()
        ),
        probability.cast(DOUBLE).alias("probability"),
        predicted.cast(INT).alias("predicted"),
    )


def _get_model_weights(model: FittedModel) -> dict[str, float | None]:
    classifier = model.pipeline and model.pipeline.stages[-1]
    return {
        "coefficient": classifier and float(classifier.coefficients[0]),
        "intercept": classifier and classifier.intercept,
    }
