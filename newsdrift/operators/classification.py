"""Exact binary classification metrics for scores that predict positive returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
    xxhash64,
)

from newsdrift.functions.aggregates import total
from newsdrift.functions.scores import to_basis_points
from newsdrift.functions.times import to_day
from newsdrift.operators.horizons import (
    direction_counts,
    fill_missing_groups,
    get_horizons,
    get_complete_outcomes,
    went_up,
)
from newsdrift.operators.ranks import centered_rank, with_low_cardinality_ranks
from newsdrift.operators.returns import forward_returns


def evaluate_scores(
    counts: DataFrame, group_cols: list[str], score: Column
) -> DataFrame:
    """Compute class counts, the confusion matrix, `accuracy`, `auc` and `log_loss` per group for a log-odds score.

    `counts` comes from `direction_counts`, and a score above 0 predicts a positive return. AUC is computed from
    the rank sum of the positive class, with ties counting as half; it is null if a class is missing.
    """
    by_score = counts.groupBy(*group_cols, score.alias("score")).agg(
        F.sum("n").alias("n"), F.sum("n_positive").alias("n_positive")
    )
    score = col("score")
    n = col("n")
    positives = col("n_positive")
    negatives = n - positives
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    softplus = greatest(score, lit(0.0)) + log1p(exp(-F.abs(score)))
    return (
        with_low_cardinality_ranks(by_score, group_cols, "score")
        .groupBy(*group_cols)
        .agg(
            total(n).alias("n"),
            total(positives).alias("n_positive"),
            total(when(score > 0, positives)).alias("true_pos"),
            total(when(score > 0, negatives)).alias("false_pos"),
            total(when(score <= 0, negatives)).alias("true_neg"),
            total(when(score <= 0, positives)).alias("false_neg"),
            (
                F.sum(when(score > 0, positives).when(score <= 0, negatives)) / F.sum(n)
            ).alias("accuracy"),
            when(
                count(score) > 0,
                0.5 + try_divide(F.sum(positives * centered_rank()), n_pairs),
            ).alias("auc"),
            (F.sum(n * softplus - positives * score) / F.sum(n)).alias("log_loss"),
        )
    )


def evaluate_sentiment(model: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy and AUC for each horizon, using raw sentiment as the predictor."""
    counts = direction_counts(
        get_complete_outcomes(model), ["horizon"], "forward_return"
    )
    metrics = evaluate_scores(counts, ["horizon"], col("sentiment")).drop(
        "n_positive", "log_loss"
    )
    return fill_missing_groups(metrics, get_horizons(model))


def roc_curve(model: DataFrame, return_col: str = "ret_1d") -> DataFrame:
    """Compute the ROC curve with every distinct sentiment as an inclusive threshold, without downsampling."""
    # The unpartitioned window has one row per distinct score, so at most 20,001 rows.
    descending_window = Window.orderBy(desc("sentiment"))
    cumulative_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positive_sum = F.sum("n_positive")
    negative_sum = F.sum(col("n") - col("n_positive"))
    true_pos = positive_sum.over(cumulative_window)
    false_pos = negative_sum.over(cumulative_window)
    positives = positive_sum.over(full_window)
    negatives = negative_sum.over(full_window)
    return direction_counts(
        model.dropna(subset=["sentiment", return_col]), [], return_col
    ).select(
        to_basis_points().alias("threshold_bp"),
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        try_divide(true_pos, positives).alias("tpr"),
        try_divide(false_pos, negatives).alias("fpr"),
        ((true_pos + negatives - false_pos) / (positives + negatives)).alias(
            "accuracy"
        ),
    )


def evaluate_predictions_by_day(predictions: DataFrame, prices: DataFrame) -> DataFrame:
    """Count predictions per publication `day` and evaluate those with a known next-day return.

    A large gap between `mean_probability` and `share_up` indicates calibration drift. `brier_score` is the mean
    squared error of the probabilities (0.25 for a constant 0.5). Rows missing a probability or timestamp are dropped.
    """
    valid_predictions = predictions.dropna(
        subset=["probability", "published_at"]
    ).withColumn("day", to_day("published_at"))
    # These articles may not be stored yet. The join only needs an id to salt hot (ticker, day) keys, so hash the URL.
    with_returns = forward_returns(
        valid_predictions.withColumn("article_id", xxhash64("url")), prices
    )
    label = went_up("ret_1d").cast("int")
    daily_metrics = with_returns.groupBy("day").agg(
        count("*").alias("n_known"),
        avg((col("predicted") == label).cast("int")).alias("accuracy"),
        avg("probability").alias("mean_probability"),
        avg(label).alias("share_up"),
        avg((col("probability") - label) ** 2).alias("brier_score"),
    )
    return (
        valid_predictions.groupBy("day")
        .agg(count("*").alias("n_predicted"))
        .join(daily_metrics, "day", "left")
        .fillna(0, ["n_known"])
    )
