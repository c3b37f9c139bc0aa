"""As-of joins by ticker and calendar day.

Sorting all of a ticker's events in one window would send the most active ticker to a single task. To avoid this
skew, events are first reduced to their distinct days, and bars to one row per day. A ticker's window then holds
at most one row per calendar day, regardless of its number of articles or bars.

The lookup results are joined back to the events with a salted equi-join, so even a hot (ticker, day) key is spread
over many tasks. A bitmask per day records which salts its events use, and the result is replicated only for those,
so salting adds no cost for low-volume days. Events are rows with `article_id`, `ticker` and `day`.

When sorted output is requested, range partitions replace the salts. A single shuffle of the events then serves
both the join and the sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_or, col, explode, expr, last, struct

from newsdrift.operators.ranges import assign_range_partitions

KEY = ["ticker", "day"]

_N_SALTS = 64
_SALT = f"pmod(hash(article_id), {_N_SALTS})"


def forward_fill(days: DataFrame, series: DataFrame) -> DataFrame:
    """Add a `latest` struct to each row of `days`: the ticker's last `series` row on or before that day.

    Both sides must already be aggregated by day; `series` has at most one row per ticker and day.
    """
    observations = series.select(
        *KEY, struct(*series.drop("ticker").columns).alias("_known")
    )
    ticker_window = Window.partitionBy("ticker").orderBy("day", col("_known").isNull())
    latest = last("_known", ignorenulls=True).over(
        ticker_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        days.unionByName(observations, allowMissingColumns=True)
        .withColumn("latest", latest)
        .filter(col("_known").isNull())
        .drop("_known")
    )


def join_asof(events: DataFrame, series: DataFrame) -> DataFrame:
    """Add `latest` as `forward_fill` does, allowing any number of events per ticker and day."""
    days = _build_lookup_keys(events).groupBy(*KEY).agg(bit_or("salts").alias("salts"))
    return _join_lookup_results(events, forward_fill(days, series))


def join_by_day(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join `events` to `lookup` on ticker and day."""
    days = _build_lookup_keys(events).groupBy(*KEY).agg(bit_or("salts").alias("salts"))
    return _join_lookup_results(events, days.join(lookup, KEY), "inner")


def join_bars_around(
    events: DataFrame,
    bars: DataFrame,
    offsets: Sequence[int],
    fields: Sequence[str] = ("close",),
    order: Sequence[str] = (),
) -> DataFrame:
    """Add the ticker's bars around midnight at the start of each event's `day`, as structs of date and `fields`.

    `before` is the last bar at or before that midnight. For each offset N, `after_N` is the first bar at least
    N calendar days later, with no upper bound. A struct is null if there is no such bar.

    If `order` (ticker, time and id) is given, the output is range-partitioned and sorted. A write or collect preserves
    that order, but `limit` may return any rows. The event keys are then read eagerly to compute the range boundaries.
    """
    if not order:
        return _join_lookup_results(
            events,
            _lookup_bars_around(
                _build_lookup_keys(events),
                "salts",
                "bit_or(salts)",
                bars,
                offsets,
                fields,
            ),
        )
    ranged_events, n_ranges = assign_range_partitions(events, order)
    if n_ranges == 1:
        return join_bars_around(events, bars, offsets, fields).orderBy(*order)

    lookup_keys = ranged_events.filter("day IS NOT NULL")
    lookup_results = _lookup_bars_around(
        lookup_keys,
        "_range",
        "sequence(min(_range), max(_range))",
        bars,
        offsets,
        fields,
    )
    replicated = lookup_results.withColumn("_range", explode("_range")).repartitionById(
        n_ranges, "_range"
    )
    # Each range has a bounded number of events and at most as many lookup results, so the results fit in a hash table.
    joined = ranged_events.repartitionById(n_ranges, "_range").join(
        replicated.hint("shuffle_hash"), [*KEY, "_range"], "left"
    )
    return joined.drop("_range").sortWithinPartitions(*order)


def _lookup_bars_around(
    lookup_keys: DataFrame,
    routing_col: str,
    routing_agg: str,
    bars: DataFrame,
    offsets: Sequence[int],
    fields: Sequence[str],
) -> DataFrame:
    """Look up the bars around each ticker's days. `routing_agg` combines a day's salts or ranges into `routing_col`."""

    def daily_bar_sql(agg_func: str) -> str:
        # Aggregate field by field, since aggregating a struct would force a sort.
        field_exprs = ", ".join(
            f"{agg_func}_by({name}, date) AS {name}" for name in fields
        )
        return f"if({agg_func}(date) IS NULL, NULL, struct({agg_func}(date) AS date, {field_exprs}))"

    def nearest_bar_sql(bar_col: str, direction: str, offset_days: int) -> str:
        # An expanding frame is evaluated in one pass, so forward lookups sort in descending order.
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {offset_days} PRECEDING"
        return f"last({bar_col}) IGNORE NULLS OVER (PARTITION BY ticker ORDER BY day {direction} {frame})"

    daily_bars = (
        bars.selectExpr("ticker", "date(date) AS day", "date", *fields)
        .unionByName(lookup_keys.select(*KEY, routing_col), allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            expr(f"{routing_agg} AS {routing_col}"),
            expr(f"{daily_bar_sql('min')} AS first_bar"),
            expr(f"{daily_bar_sql('max')} AS last_bar"),
        )
    )
    starts_at_midnight = "first_bar.date = cast(day AS timestamp_ntz)"
    before_expr = f"if({starts_at_midnight}, first_bar, {nearest_bar_sql('last_bar', 'ASC', 1)}) AS before"
    after_exprs = [
        f"{nearest_bar_sql('first_bar', 'DESC', offset)} AS after_{offset}"
        for offset in offsets
    ]
    return daily_bars.selectExpr(*KEY, routing_col, before_expr, *after_exprs)


def _build_lookup_keys(events: DataFrame) -> DataFrame:
    return events.filter("day IS NOT NULL").selectExpr(
        *KEY, f"shiftleft(1L, {_SALT}) AS salts"
    )


def _join_lookup_results(
    events: DataFrame, lookup_results: DataFrame, how: str = "left"
) -> DataFrame:
    replicated = (
        lookup_results.filter("salts IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {_N_SALTS - 1})) AS salt")
        .filter("bit_get(salts, salt) = 1")
    )
    return (
        events.selectExpr("*", f"{_SALT} AS salt")
        .join(replicated, [*KEY, "salt"], how)
        .drop("salt", "salts")
    )
