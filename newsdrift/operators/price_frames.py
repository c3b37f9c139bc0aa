"""Reshape wide price frames with flat or two-level headers into one row per bar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from newsdrift.functions.numbers import nan_to_null
from newsdrift.operators.price_lines import (
    LOOKBACK_DAYS,
    OK,
    accepted_bars,
    with_verdict,
)
from newsdrift.operators.tags import with_in_universe
from newsdrift.schemas import PRICE_KEY

# Maps vendor field names to output column names.
FIELD_COLUMNS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}
REQUIRED_FIELDS = ["Open", "High", "Low", "Close", "Volume"]


def deduplicate_frames(frames: DataFrame) -> DataFrame:
    """Deduplicate frames that were landed more than once."""
    return frames.dropDuplicates(["frame_id"])


def inspect_frames(frames: DataFrame) -> DataFrame:
    """Add each frame's `layout`, its `missing_fields` and whether it is `accepted`.

    `fields` has one element per frame column: the field name for the requested ticker, or null if the
    column belongs to another ticker.
    """
    level0 = col("headings.level0")
    level1 = col("headings.level1")
    is_empty = ~coalesce((size("headings") > 0) & (size("bars") > 0), lit(False))
    no_fields = array().cast("array<string>")

    def build_shape(layout: str, fields: Column) -> Column:
        return struct(lit(layout).alias("layout"), fields.alias("fields"))

    detected_shape = (
        when(is_empty, build_shape("empty", no_fields))
        .when(size(array_compact(level1)) == 0, build_shape("flat", level0))
        .when(
            _has_all_fields(level0) & _contains_ticker(level1),
            build_shape("field_first", _mask_other_ticker_fields(level0, level1)),
        )
        .when(
            _has_all_fields(level1) & _contains_ticker(level0),
            build_shape("ticker_first", _mask_other_ticker_fields(level1, level0)),
        )
        .when(_has_all_fields(level0), build_shape("field_first_unlabelled", level0))
        .when(_has_all_fields(level1), build_shape("ticker_first_unlabelled", level1))
        .otherwise(build_shape("unexpected", no_fields))
    )
    return (
        frames.withColumn("_shape", detected_shape)
        .select(*frames.columns, "_shape.*")
        .withColumn(
            "missing_fields",
            array_join(array_except(lit(REQUIRED_FIELDS), "fields"), ","),
        )
        .withColumn("accepted", col("missing_fields") == "")
    )


def unstack_frames(inspected: DataFrame) -> DataFrame:
    """Explode frames accepted by `inspect_frames` to one row per bar, with the requested ticker's values as columns."""
    field_indices = {
        f"_at_{column}": get_field_index(field)
        for field, column in FIELD_COLUMNS.items()
    }
    bars = (
        inspected.filter("accepted")
        .withColumns(field_indices)
        .select("*", posexplode("bars").alias("position", "bar"))
    )
    return bars.select(
        "frame_id",
        (col("position") + 1).alias("bar_no"),
        "ticker",
        "fetched_at",
        "bar.date",
        *(
            nan_to_null(get("bar.cells", f"_at_{column}")).alias(column)
            for column in FIELD_COLUMNS.values()
        ),
    )


def frames_to_bars(
    inspected: DataFrame, universe: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Extract the valid bars from inspected frames."""
    validated = with_verdict(unstack_frames(inspected), universe, lookback_days)
    return accepted_bars(validated, struct("fetched_at", "frame_id", "bar_no"))


def reconcile_frames(
    frames: DataFrame, universe: DataFrame, prices: DataFrame
) -> DataFrame:
    """Report each frame's load `outcome` and its counts of rejected, inserted and ignored bars."""
    inspected = inspect_frames(deduplicate_frames(frames))
    verdict = col("verdict")
    layout = col("layout")
    is_incomplete = verdict == "missing_ohlc"
    verdict_counts = with_verdict(unstack_frames(inspected), universe).groupBy(
        "frame_id"
    )
    verdict_counts = verdict_counts.agg(
        count_if(verdict.isin("bad_date", "outside_window")).alias("n_outside_window"),
        count_if(is_incomplete).alias("n_missing_ohlc"),
        count_if(verdict == OK).alias("n_ok"),
        min_by("date", when(is_incomplete, col("bar_no"))).alias("first_missing_date"),
    )
    first_arrivals = (
        frames_to_bars(inspect_frames(frames), universe)
        .groupBy(*PRICE_KEY)
        .agg(F.min("arrival").alias("first"))
    )
    inserted = first_arrivals.join(prices, list(PRICE_KEY), "left_anti").groupBy(
        "first.frame_id"
    )
    outcome = (
        when(~col("in_universe"), "unknown_ticker")
        .when(layout == "empty", "no_data")
        .when(layout == "unexpected", "bad_shape")
        .when(~col("accepted"), "missing_columns")
        .otherwise("loaded")
    )
    report = with_in_universe(inspected, universe).select(
        "frame_id",
        "ticker",
        outcome.alias("outcome"),
        when(outcome == "missing_columns", col("missing_fields")).alias(
            "missing_fields"
        ),
        zeroifnull(array_size("bars")).cast("bigint").alias("n_bars"),
    )
    count_columns = ["n_outside_window", "n_missing_ohlc", "n_inserted"]
    return (
        report.join(verdict_counts, "frame_id", "left")
        .join(inserted.agg(count("*").alias("n_inserted")), "frame_id", "left")
        .fillna(0, [*count_columns, "n_ok"])
        .select(
            *report.columns,
            *count_columns,
            expr("n_ok - n_inserted AS n_ignored"),
            "first_missing_date",
        )
    )


def get_field_index(field: str) -> Column:
    """Return the field's column index in an inspected frame, or null if the field is missing or duplicated."""
    n_matches = size("fields") - size(array_remove("fields", field))
    return when(n_matches == 1, array_position("fields", field).cast("int") - 1)


def _has_all_fields(level: Column) -> Column:
    return size(array_except(lit(list(FIELD_COLUMNS)), level)) == 0


def _contains_ticker(level: Column) -> Column:
    return array_contains(level, col("ticker"))


def _mask_other_ticker_fields(fields: Column, labels: Column) -> Column:
    return zip_with(
        fields, labels, lambda field, label: when(label == col("ticker"), field)
    )
