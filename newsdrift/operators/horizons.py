"""Reshape the model dataset to long format so that all horizons can be processed in one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from newsdrift.functions.scores import (
    LABELS,
    STEPS_PER_UNIT,
    to_basis_points,
    sentiment_label,
)
from newsdrift.schemas import HORIZONS

HORIZON_AND_LABEL = ["horizon", "label"]


def get_horizons(model: DataFrame) -> list[int]:
    """List the horizons that have a return column in the dataset."""
    return [days for days in HORIZONS if f"ret_{days}d" in model.columns]


def unpivot_horizons(model: DataFrame) -> DataFrame:
    """Unpivot each row into one row per `horizon`, with its nullable `forward_return` and sentiment `label`."""
    horizon_structs = [
        struct(lit(days).alias("horizon"), col(f"ret_{days}d").alias("forward_return"))
        for days in get_horizons(model)
    ]
    return model.withColumn("label", sentiment_label()).select(
        "*", inline(array(*horizon_structs))
    )


def get_complete_outcomes(model: DataFrame) -> DataFrame:
    """Return the rows of `unpivot_horizons` where both sentiment and forward return are non-null."""
    # A single predicate on both columns cannot be pushed down below scoring, where it would score every article twice.
    return unpivot_horizons(model).dropna(subset=["sentiment", "forward_return"])


def went_up(return_col: str) -> Column:
    """Check whether the return is strictly positive."""
    return col(return_col) > 0


def direction_counts(
    df: DataFrame, group_cols: list[str], return_col: str
) -> DataFrame:
    """Count rows (`n`) and positive returns (`n_positive`) per group and distinct `sentiment`.

    These counts are sufficient for the direction models and metrics, and take at most 20,001 rows per group.
    """
    by_score = df.groupBy(
        *group_cols, (to_basis_points() / STEPS_PER_UNIT).alias("sentiment")
    )
    return by_score.agg(
        count("*").alias("n"), count_if(went_up(return_col)).alias("n_positive")
    )


def fill_missing_groups(summary: DataFrame, horizons: list[int]) -> DataFrame:
    """Add zero-count rows for missing horizons, or missing horizon-label pairs if the summary has a `label` column."""
    groups = summary.sparkSession.range(1, numPartitions=1).select(
        explode(lit(horizons)).alias("horizon")
    )
    if "label" in summary.columns:
        groups = groups.withColumn("label", explode(lit(list(LABELS))))
    count_cols = [name for name, dtype in summary.dtypes if dtype == "bigint"]
    # Safe to broadcast: the summary has at most one row per group.
    return groups.join(broadcast(summary), groups.columns, "left").fillna(0, count_cols)
