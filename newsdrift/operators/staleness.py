"""Find the returns that new or restated bars may invalidate, so incremental updates read and recompute only those."""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lit,
)

from newsdrift.functions.numbers import is_finite
from newsdrift.functions.times import to_day, to_month
from newsdrift.limits import MAX_BROADCAST_KEYS
from newsdrift.operators.merge import union_by_name
from newsdrift.schemas import HORIZONS, PERIOD, TIMESTAMP_NTZ
from newsdrift.scratch import materialize

# Initial lookback window for base closes. Only new listings and long trading halts need older bars.
_RECENT_WINDOW = timedelta(days=31)


class StaleRange:
    """Per-ticker publication date ranges whose returns may be invalidated by the `changed` bars.

    For each changed day, the range runs from a few days before the previous day with a valid bar in `bars` to the
    next such day. Earlier articles have all their horizons resolved by then, and later ones use a later base
    close. `new_tags` holds the tags of articles that have no returns yet and therefore also need bars.

    The earliest timestamp is pushed down to the scans as a predicate, so they skip older files and row groups.
    Inputs with a `period` column are also filtered on it, which prunes the partitions of all other months.
    """

    def __init__(
        self, changed: DataFrame, bars: DataFrame, new_tags: DataFrame | None = None
    ):
        changed_days = changed.select("ticker", to_day("date").alias("day"))
        required_days = (
            changed_days
            if new_tags is None
            else changed_days.union(new_tags.select("ticker", "day").dropna())
        )
        self._starts, self._first_bar_day = _first_bar_days(required_days, bars)

        spans = materialize(_spans(changed_days, self.bars_needed(bars)))
        by_month = (
            spans.groupBy(to_month("_first"))
            .agg(F.min("_first"), F.max("_last"), count("*"))
            .collect()
        )
        self._spans = _broadcast_if_small(
            spans, sum(n_spans for *_, n_spans in by_month)
        )
        self._stretches = [(start, end) for _, start, end, _ in by_month]

    def published_within(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `ticker` and `published_at` fall within the stale range."""
        return _prune_by_date_ranges(df, "published_at", self._stretches).join(
            self._spans, _in_span(), "left_semi"
        )

    def published_outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that fall outside the stale range."""
        return df.join(self._spans, _in_span(), "left_anti")

    def bars_needed(self, bars: DataFrame) -> DataFrame:
        """Return the bars that may be needed to compute returns for the stale range and the new tags."""
        is_needed = (col("ticker") == col("_ticker")) & (
            to_day("date") >= col("_bar_day")
        )
        date_ranges = [(self._first_bar_day, date.max)] if self._first_bar_day else []
        return _prune_by_date_ranges(bars, "date", date_ranges).join(
            self._starts, is_needed, "left_semi"
        )


def _broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    return broadcast(df) if n_rows <= MAX_BROADCAST_KEYS else df


def _in_span() -> Column:
    return (col("ticker") == col("_ticker")) & to_day("published_at").between(
        col("_first"), col("_last")
    )


def _prune_by_date_ranges(
    df: DataFrame, time_col: str, date_ranges: list[tuple[date, date]]
) -> DataFrame:
    """Keep the rows that may fall within `date_ranges`, using partition pruning and predicate pushdown."""
    if not date_ranges:
        return df.drop(PERIOD).filter(lit(False))
    if PERIOD in df.columns:
        month_filters = (
            col(PERIOD).between(start.isoformat()[:7], end.isoformat()[:7])
            for start, end in date_ranges
        )
        df = df.filter(reduce(or_, month_filters)).drop(PERIOD)
    return df.filter(
        col(time_col) >= lit(min(date_ranges)[0].isoformat()).cast(TIMESTAMP_NTZ)
    )


def _first_bar_days(days: DataFrame, bars: DataFrame) -> tuple[DataFrame, date | None]:
    """Return the first required `_bar_day` for each `_ticker` in `days`, and the minimum across all tickers."""
    first_changes = materialize(
        days.groupBy("ticker").agg(F.min("day").alias("first_change"))
    )
    n_tickers, earliest = first_changes.agg(count("*"), F.min("first_change")).first()
    lookback_ranges = (
        [(max(earliest, date.min + _RECENT_WINDOW) - _RECENT_WINDOW, date.max)]
        if earliest
        else []
    )
    start_days = materialize(
        _starts(first_changes, _prune_by_date_ranges(bars, "date", lookback_ranges))
    )
    n_unresolved, first_bar_day = start_days.agg(
        count_if(~col("is_settled")), F.min("_bar_day")
    ).first()
    if n_unresolved:
        unresolved = start_days.filter(~col("is_settled")).select(
            "ticker", "first_change"
        )
        full_history = bars.join(
            _broadcast_if_small(unresolved, n_unresolved), "ticker", "left_semi"
        )
        start_days = start_days.filter("is_settled").union(
            materialize(_starts(unresolved, full_history))
        )
        first_bar_day = start_days.agg(F.min("_bar_day")).first()[0]
    return (
        _broadcast_if_small(
            start_days.select(col("ticker").alias("_ticker"), "_bar_day"), n_tickers
        ),
        first_bar_day,
    )


def _starts(first_changes: DataFrame, bars: DataFrame) -> DataFrame:
    """Find each ticker's first stale `_article_day` and the `_bar_day` of its base close, using only the given bars."""
    # The set size is bounded by the number of calendar days, regardless of the number of bars.
    valid_days = (
        bars.filter(is_finite("close"))
        .groupBy("ticker")
        .agg(collect_set(to_day("date")).alias("days"))
    )

    def last_valid_day_before(cutoff_col: str) -> Column:
        return array_max(F.filter("days", lambda day: day < col(cutoff_col)))

    bar_day = last_valid_day_before("_article_day")
    return (
        first_changes.join(valid_days, "ticker", "left")
        .withColumn(
            "_article_day",
            _first_stale_day(last_valid_day_before("first_change"), "first_change"),
        )
        .withColumns(
            {
                "_bar_day": coalesce(bar_day, "_article_day"),
                "is_settled": bar_day.isNotNull(),
            }
        )
        .drop("days")
    )


def _spans(changed_days: DataFrame, bars: DataFrame) -> DataFrame:
    """Merge each `_ticker`'s stale days into [`_first`, `_last`] intervals. Windows hold one row per calendar day."""
    valid_days = bars.filter(is_finite("close")).select(
        "ticker", to_day("date").alias("day")
    )
    days = union_by_name(
        changed_days.withColumn("is_changed", lit(True)),
        valid_days.withColumn("usable", col("day")),
    )
    days = days.groupBy("ticker", "day").agg(
        F.max("is_changed").alias("is_changed"), F.max("usable").alias("usable")
    )

    asc_window, desc_window = (
        Window.partitionBy("ticker").orderBy(order)
        for order in (asc("day"), desc("day"))
    )
    prev_valid_day = F.max("usable").over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_valid_day = F.min("usable").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = {
        "_first": _first_stale_day(prev_valid_day, "day"),
        "_last": coalesce(next_valid_day, _date_literal(date.max)),
    }
    return (
        days.withColumns(bounds)
        .filter("is_changed")
        .withColumn("opens_run", col("_first") > lag("_last").over(asc_window))
        .withColumn("run", count_if("opens_run").over(asc_window))
        .groupBy(col("ticker").alias("_ticker"), "run")
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .drop("run")
    )


def _first_stale_day(prev_valid_day: Column, changed_day_col: str) -> Column:
    # Without an earlier bar, no earlier article has a base close.
    return greatest(
        coalesce(prev_valid_day - (max(HORIZONS) - 1), changed_day_col),
        _date_literal(date.min),
    )


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")
