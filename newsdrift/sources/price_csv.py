"""Reader for raw price CSV files with varying headers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    least,
    left,
    length,
    lit,
    lower,
    nullifzero,
    replace,
    size,
    struct,
    transform,
    when,
)

from newsdrift.functions.text import trim
from newsdrift.operators.dictionaries import join_dictionary
from newsdrift.schemas import PRICE_DOWNLOADS
from newsdrift.scratch import materialize
from newsdrift.sources.csv_records import has_unclosed_quote, read_csv_files

REQUIRED_COLUMNS = ("date", "open", "high", "low", "close", "volume")
MISSING_COLUMNS = "missing_columns"


class PriceFiles(NamedTuple):
    """Raw price `lines`, each with `had_adj_column`, and the `path` of each file that lacks a required column."""

    lines: DataFrame
    skipped: DataFrame


def read_price_csv(spark: SparkSession, input_dir: str) -> PriceFiles:
    """Read all CSV files under a directory as one table, matching columns by header name.

    Each line is parsed using the column positions in its file's header, regardless of the header's length. Headers
    may be spelled `Adj Close` or `adj_close`. Files that lack a required column are skipped. A file without request
    metadata is treated as a single download of the ticker in its file name, fetched at its modification time.
    """
    lines_df, skipped_df = read_all_price_lines(spark, input_dir)
    usable_df = lines_df.filter(~col("defect").eqNullSafe(MISSING_COLUMNS))
    return PriceFiles(
        usable_df.select(*PRICE_DOWNLOADS.names, "had_adj_column"), skipped_df
    )


def read_all_price_lines(spark: SparkSession, input_dir: str) -> PriceFiles:
    """Like `read_price_csv`, but keep every line except headers and blank lines, and add lineage and error columns.

    Each line has its source `path`, its `record_no` in that file and its `raw_text`. Its `defect` is null or one of
    'missing_columns', 'unclosed_quote', 'too_few_fields' and 'too_many_fields'.
    """
    files_df, records_df = read_csv_files(spark, input_dir)
    records_df = records_df.filter(col("raw_text") != "")
    header_index_df = materialize(
        records_df.groupBy("file_id").agg(F.min("record_no").alias("header_no"))
    )
    headers_df = join_dictionary(records_df, header_index_df, "file_id").filter(
        col("record_no") == col("header_no")
    )
    headers_df = headers_df.select(
        "file_id",
        "header_no",
        size("cells").alias("width"),
        _header_column_positions().alias("places"),
    )
    has_required_columns = least(
        *(col(f"places.{name}").isNotNull() for name in REQUIRED_COLUMNS)
    )
    metadata_df = materialize(
        files_df.join(headers_df, "file_id", "left").withColumn(
            "is_usable", has_required_columns
        )
    )

    defaults = {
        "download_id": col("file_id"),
        "line_no": col("record_no"),
        "ticker": left("file_name", length("file_name") - len(".csv")),
        "fetched_at": col("modified_at"),
    }

    def parse_column(name: str) -> Column:
        data_type = PRICE_DOWNLOADS[name].dataType
        position = col(f"places.{name}")
        default = defaults.get(name, lit(None)).cast(data_type)
        return (
            when(position.isNull(), default)
            .otherwise(get("cells", position).try_cast(data_type))
            .alias(name)
        )

    defect = (
        when(~col("is_usable"), MISSING_COLUMNS)
        .when(has_unclosed_quote(col("raw_text")), "unclosed_quote")
        .when(size("cells") < col("width"), "too_few_fields")
        .when(size("cells") > col("width"), "too_many_fields")
    )
    data_rows_df = join_dictionary(records_df, metadata_df, "file_id").filter(
        col("record_no") > col("header_no")
    )
    lines_df = data_rows_df.select(
        *map(parse_column, PRICE_DOWNLOADS.names),
        col("places.adj_close").isNotNull().alias("had_adj_column"),
        "path",
        "record_no",
        "raw_text",
        defect.alias("defect"),
    )
    return PriceFiles(lines_df, metadata_df.filter(~col("is_usable")).select("path"))


def _header_column_positions() -> Column:
    """Return a struct with each known column's zero-based position in a header row's `cells`, or null if absent."""
    headers = transform(
        "cells", lambda cell: replace(lower(trim(cell)), lit(" "), lit("_"))
    )
    positions = {
        name: nullifzero(array_position(headers, name)).cast("int") - 1
        for name in PRICE_DOWNLOADS.names
    }
    return struct(*(position.alias(name) for name, position in positions.items()))
