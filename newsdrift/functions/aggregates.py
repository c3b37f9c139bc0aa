"""Aggregate expressions that return null for undefined statistics instead of returning NaN or raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

# Two points are always collinear, so a correlation needs at least three.
MIN_PAIRS = 3


def is_correlatable(x: Column, y: Column) -> Column:
    """Return whether the group has enough non-null pairs and neither variable is constant across them."""
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    return (count(paired_x) >= MIN_PAIRS) & both_vary


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs. Avoids Spark's `corr`, which raises on zero variance."""
    stddev_product = stddev_pop(when(y.isNotNull(), x)) * stddev_pop(
        when(x.isNotNull(), y)
    )
    return when(is_correlatable(x, y), try_divide(covar_pop(x, y), stddev_product))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows that satisfy the condition, ignoring rows where it is null."""
    return avg(condition.cast("int"))


def total(column: Column | str) -> Column:
    """Sum the column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def round_statistic(statistic: Column) -> Column:
    """Round to 12 decimal places to mask floating-point differences caused by summation order across tasks."""
    return F.round(statistic, 12)
