"""Exact ranks and quantiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, spark_partition_id, when

from newsdrift.scratch import materialize


def with_low_cardinality_ranks(
    counts: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Add the same columns as `with_ranks` using a single window, for low-cardinality values such as scores."""
    group_window = Window.partitionBy(*group_columns).orderBy(value_column)
    running_total = F.sum("n").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_total = F.sum("n").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.withColumns(
        {"n_below": running_total - col("n"), "n_total": group_total}
    )


def with_ranks(
    counts: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Add `n_below`, the number of rows in the group with a lower value, and `n_total`, the group size.

    `counts` has one row per group and distinct value, with its frequency `n`, so frequent values cause no skew.
    Values are range-partitioned and ranked in parallel, and only the partition totals are combined in one task.
    The partitions are materialized because resampling could produce different boundaries.
    """
    partitioned = materialize(
        counts.repartitionByRange(*group_columns, value_column).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = [*group_columns, "_range"]
    range_totals = with_low_cardinality_ranks(
        partitioned.groupBy(*range_key).agg(F.sum("n").alias("n")),
        group_columns,
        "_range",
    )
    range_offsets = range_totals.select(
        *range_key, col("n_below").alias("_start"), "n_total"
    )
    return (
        with_low_cardinality_ranks(partitioned, range_key, value_column)
        .drop("n_total")
        .join(range_offsets, range_key)
        .select(
            *counts.columns,
            (col("_start") + col("n_below")).alias("n_below"),
            "n_total"
        )
    )


def centered_rank() -> Column:
    """Return the mean rank of a value's rows minus the mean rank of its group."""
    return col("n_below") + (col("n") - col("n_total")) / 2


def quantile(value_column: str, probability: float) -> Column:
    """Build a quantile aggregate over ranked rows, interpolating at sorted position `probability * (n - 1)`."""
    position = probability * (col("n_total") - 1)

    def get_value_at(index: Column) -> Column:
        return F.max(when(col("n_below") <= index, col(value_column)))

    low = get_value_at(floor(position))
    high = get_value_at(ceil(position))
    return low + (high - low) * F.max(position - floor(position))
