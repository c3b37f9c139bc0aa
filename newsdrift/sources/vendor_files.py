"""Reader for price frames saved by the vendor's library: one CSV file per request, with a one- or two-level header.

    Date,Open,High,...        Price,Open,High,...       Ticker,ABC,ABC,...
    2025-10-17,10.5,11,...    Ticker,ABC,ABC,...        Price,Open,High,...
                              Date,,,...                Date,,,...
                              2025-10-17,10.5,11,...    2025-10-17,10.5,11,...

The header line that only labels the date column is optional. A file name like `2025-10-20T030000.000000_17_ABC.csv`
encodes the request's timestamp, ID and percent-encoded ticker. Any other file is treated as a request for the ticker
in its file name, fetched at its modification time.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    try_url_decode,
    when,
)

from newsdrift.functions.numbers import parse_number
from newsdrift.functions.times import parse_entered_time, parse_filename_time
from newsdrift.operators.dictionaries import join_dictionary
from newsdrift.operators.price_frames import (
    FIELD_COLUMNS,
    inspect_frames,
    get_field_index,
)
from newsdrift.schemas import STRING
from newsdrift.scratch import materialize
from newsdrift.sources.csv_records import read_csv_files

# Labels that the vendor writes in the first cell of a header line.
LEVEL_NAMES = ("Price", "Ticker")
DATE_NAMES = ("Date", "Datetime")

_MAX_HEADING_LINES = 3
_REQUEST_FILE_NAME_PATTERN = r"(?s)\A[^_]++_(-?\d++)_(.*)\.csv\z"
_UTC_OFFSET_PATTERN = r"[+-]\d\d:\d\d\z"


class VendorFiles(NamedTuple):
    """The `frames` validated by `inspect_frames`, one per file with its `path`, and the `bars` of accepted frames.

    The bars match the output of `unstack_frames`, plus the source file's `layout` and each bar's `line_no`.
    """

    frames: DataFrame
    bars: DataFrame


def read_vendor_files(spark: SparkSession, input_dir: str) -> VendorFiles:
    """Read all CSV files under a directory, parsing each by its own header. Large files are split across tasks."""
    files_df, records_df = read_csv_files(spark, input_dir)
    first_lines = sort_array(collect_list(struct("record_no", "cells")))["cells"].alias(
        "top"
    )
    first_lines_df = (
        records_df.filter(col("record_no") <= _MAX_HEADING_LINES + 1)
        .groupBy("file_id")
        .agg(first_lines)
    )
    frames_df = inspect_frames(
        _with_headings(
            _with_request_metadata(files_df).join(first_lines_df, "file_id", "left")
        )
    )
    positions = struct(
        *(
            get_field_index(field).alias(column)
            for field, column in FIELD_COLUMNS.items()
        )
    ).alias("places")
    frame_columns = [
        "path",
        "frame_id",
        "ticker",
        "fetched_at",
        "layout",
        "missing_fields",
        "accepted",
    ]
    frames_df = materialize(
        frames_df.select(*frame_columns, "file_id", "n_headings", positions)
    )

    lines_df = join_dictionary(
        records_df, frames_df.filter("accepted").drop("path"), "file_id"
    )
    bars_df = lines_df.filter(col("record_no") > col("n_headings")).select(
        "frame_id",
        (col("record_no") - col("n_headings")).cast("int").alias("bar_no"),
        "ticker",
        "fetched_at",
        # Strip the UTC offset because bars are dated in the exchange's local time.
        parse_entered_time(
            regexp_replace(get("cells", 0), _UTC_OFFSET_PATTERN, "")
        ).alias("date"),
        *(
            parse_number(get("cells", col(f"places.{name}") + 1)).alias(name)
            for name in FIELD_COLUMNS.values()
        ),
        "layout",
        col("record_no").cast("int").alias("line_no"),
    )
    return VendorFiles(frames_df.select(*frame_columns), bars_df)


def _with_request_metadata(files_df: DataFrame) -> DataFrame:
    name = col("file_name")
    frame_id = regexp_extract(name, _REQUEST_FILE_NAME_PATTERN, 1).try_cast("bigint")
    fetched_at = parse_filename_time(name)
    parsed = {
        "frame_id": frame_id,
        "ticker": regexp_extract(name, _REQUEST_FILE_NAME_PATTERN, 2),
        "fetched_at": fetched_at,
    }
    parsed["ticker"] = try_url_decode(replace(parsed["ticker"], lit("+"), lit("%2B")))
    defaults = {
        "frame_id": "file_id",
        "ticker": regexp_replace(name, r"\.csv\z", ""),
        "fetched_at": "modified_at",
    }
    has_metadata = frame_id.isNotNull() & fetched_at.isNotNull()
    return files_df.withColumns(
        {
            key: coalesce(when(has_metadata, parsed[key]), defaults[key])
            for key in parsed
        }
    )


def _with_headings(frames_df: DataFrame) -> DataFrame:
    """Parse each file's `top` lines into `headings`, the header line count, and the first data row (`bars`), if any."""

    def starts_with(line_index: int, labels: tuple[str, ...]) -> Column:
        return get(get("top", line_index), 0).isin(*labels)

    def get_labels(line_index: int) -> Column:
        return F.filter(get("top", line_index), lambda _, index: index > 0)

    n_headings = when(starts_with(0, DATE_NAMES), 1).when(starts_with(2, DATE_NAMES), 3)
    second_level = when(col("n_headings") > 1, get_labels(1)).otherwise(
        array_repeat(lit(None).cast(STRING), 0)
    )
    return frames_df.withColumn(
        "n_headings", n_headings.when(starts_with(0, LEVEL_NAMES), 2).otherwise(1)
    ).withColumns(
        {
            "headings": arrays_zip(
                get_labels(0).alias("level0"), second_level.alias("level1")
            ),
            "bars": F.slice("top", col("n_headings") + 1, 1),
        }
    )
