"""Parse raw price lines into typed bars and validate them before they are stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from newsdrift.functions.aggregates import total
from newsdrift.functions.numbers import parse_number, whole_or_zero
from newsdrift.functions.times import days_before, parse_bar_time
from newsdrift.operators.merge import union_by_name
from newsdrift.operators.tags import with_in_universe
from newsdrift.schemas import PRICE_KEY

LOOKBACK_DAYS = 365

OHLC = ("open", "high", "low", "close")
BAR_VALUES = (*OHLC, "adj_close", "volume")
OK = "ok"


def deduplicate_lines(downloads: DataFrame) -> DataFrame:
    """Deduplicate lines that were landed more than once."""
    return downloads.dropDuplicates(["download_id", "line_no"])


def is_outside_window(lookback_days: int) -> Column:
    """Check whether a bar's `date` falls outside the `lookback_days` preceding `fetched_at`."""
    date = col("date")
    fetched_at = col("fetched_at")
    return (date >= fetched_at) | (date < days_before(fetched_at, lookback_days))


def with_verdict(
    bars: DataFrame, universe: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Apply defaults to parsed bars and add `verdict`: 'ok', or the first rejection reason.

    A missing adjusted close defaults to the close, and a missing volume to 0.
    """
    verdict = (
        when(~col("in_universe"), "unknown_ticker")
        .when(col("date").isNull(), "bad_date")
        .when(is_outside_window(lookback_days), "outside_window")
        .when(greatest(*(col(name).isNull() for name in OHLC)), "missing_ohlc")
        .otherwise(OK)
    )
    defaults = {
        "adj_close": coalesce("adj_close", "close"),
        "volume": whole_or_zero(col("volume")),
    }
    return (
        with_in_universe(bars, universe)
        .withColumns(defaults | {"verdict": verdict})
        .drop("in_universe")
    )


def clean_lines(
    downloads: DataFrame, universe: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Parse each line's date and numeric values, and add its `verdict`."""
    parsed_columns = {name: parse_number(col(name)) for name in BAR_VALUES} | {
        "date": parse_bar_time(col("date"))
    }
    return with_verdict(downloads.withColumns(parsed_columns), universe, lookback_days)


def accepted_bars(validated: DataFrame, arrival_order: Column) -> DataFrame:
    """Return the bars that passed validation; `arrival_order` orders bars with the same ticker and date."""
    return validated.filter(col("verdict") == OK).select(
        *PRICE_KEY, *BAR_VALUES, arrival_order.alias("arrival")
    )


def downloads_to_bars(
    downloads: DataFrame, universe: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Convert each valid line to a bar."""
    return accepted_bars(clean_lines(downloads, universe, lookback_days), _line_order())


def reconcile_lines(
    downloads: DataFrame, universe: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count, per ticker, the lines a load rejects, inserts and ignores, and the ignored lines with a different close.

    Lines and stored bars are aggregated by close, then by bar, then by ticker, to avoid a skewed join. Stored
    bars have a null arrival, which sorts first; rejected lines are grouped under a null date.
    """
    is_ok = col("verdict") == OK
    lines = clean_lines(deduplicate_lines(downloads), universe).select(
        "ticker",
        *(when(is_ok, col(name)).alias(name) for name in ("date", "close")),
        _line_order()
    )
    counts_by_close = (
        union_by_name(lines, prices.select(*PRICE_KEY, "close"))
        .groupBy(*PRICE_KEY, "close")
        .agg(count("arrival").alias("n"), F.min(struct("arrival")).alias("first"))
    )
    counts_by_bar = counts_by_close.groupBy(*PRICE_KEY).agg(
        F.sum("n").alias("n"),
        (F.sum("n") - min_by("n", "first")).alias("n_other_close"),
        F.min("first")["arrival"].isNotNull().alias("is_new"),
    )
    is_valid_bar = col("date").isNotNull()
    n_inserted = count_if(is_valid_bar & col("is_new"))
    return (
        union_by_name(
            counts_by_bar, universe.select("ticker", lit(True).alias("configured"))
        )
        .groupBy("ticker")
        .agg(
            total("n").alias("n_lines"),
            total(when(~is_valid_bar, col("n"))).alias("n_rejected"),
            n_inserted.alias("n_inserted"),
            (total(when(is_valid_bar, col("n"))) - n_inserted).alias("n_ignored"),
            total(when(is_valid_bar, col("n_other_close"))).alias("n_restated"),
            F.max("date").alias("last_date"),
            F.max("configured").alias("configured"),
        )
        .filter(col("configured") | (col("n_lines") > 0))
        .drop("configured")
    )


def _line_order() -> Column:
    return struct("fetched_at", "download_id", "line_no").alias("arrival")
