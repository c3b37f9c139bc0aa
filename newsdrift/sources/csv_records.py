"""Read a folder of CSV files as records, each with its record number within the file, raw text and cells.

Spark's CSV reader needs a fixed schema and exposes neither record numbers nor raw text. The files are therefore read
as splittable text, and line numbers in each split are offset by the line counts of the preceding splits. A file is
only read whole by a single task if it has a multiline quoted value or a name that Spark skips.
"""

import io
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from newsdrift.limits import MAX_BROADCAST_KEYS
from newsdrift.scratch import materialize
from newsdrift.session import get_shuffle_partitions
from newsdrift.sources import files

# A quote that is not closed within this many lines is treated as malformed and affects only its own line.
MAX_LINES_PER_RECORD = 1000

_SUFFIX = ".csv"
_FILE_LOOKUP_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": f"*{_SUFFIX}"}
_HIDDEN_FOLDER_PATTERN = re.compile(r"/[_.][^/]*/")
_RECORDS_PER_BATCH = 10_000

# RFC 4180 patterns that behave the same in Python and Java. An escaped quote ("") matches as adjacent quoted segments.
_QUOTED_VALUE_PATTERN = r'(?:"[^"]*+")++'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED_VALUE_PATTERN}(?!")[^,]*+|[^",][^,]*+|),)*+(?:"[^"]*+")*+"[^"]*+\Z'
_CELL_PATTERN = rf"\G({_QUOTED_VALUE_PATTERN}(?=,)|[^,]*+),"


class CsvFiles(NamedTuple):
    """All `files` (file_id, path, file_name, modified_at) and their `records` (file_id, record_no, raw_text, cells)."""

    files: DataFrame
    records: DataFrame


def read_csv_files(spark: SparkSession, folder: str) -> CsvFiles:
    """Recursively read all `.csv` files, including empty ones. Records are numbered from 1, counting blank lines.

    Hidden folders such as `_temporary`, which hold other jobs' uncommitted output, are skipped.
    """
    # Hadoop cannot open a file with a colon in its name.
    file_id = xxhash64("_metadata.file_path")
    is_hadoop_readable = ~col("_metadata.file_name").contains(":")
    lines_df = spark.read.text(folder, **_FILE_LOOKUP_OPTIONS).filter(
        is_hadoop_readable
    )
    lines_df = lines_df.select(
        file_id.alias("file_id"),
        col("_metadata.file_block_start").alias("piece"),
        monotonically_increasing_id().alias("serial"),
        make_valid_utf8("value").alias("raw_text"),
    )
    lines_df = materialize(lines_df)
    offsets_df = materialize(_compute_split_offsets(lines_df))
    single_line_df = lines_df.join(
        (
            broadcast(offsets_df)
            if offsets_df.count() <= MAX_BROADCAST_KEYS
            else offsets_df
        ),
        ["file_id", "piece"],
    )
    single_line_df = single_line_df.select(
        "file_id", (col("serial") + col("shift")).alias("record_no"), "raw_text"
    )

    file_ids_df = spark.read.load(folder, "binaryFile", **_FILE_LOOKUP_OPTIONS).select(
        "path", file_id.alias("file_id")
    )
    list_files = partial(_list_files, files.qualify_path(spark, folder))
    files_df = spark.range(1, numPartitions=1).mapInArrow(
        list_files, "path string, modified_at timestamp_ntz"
    )
    file_columns = {
        "file_id": coalesce("file_id", xxhash64("path")),
        "file_name": substring_index("path", "/", -1),
    }
    files_df = materialize(
        files_df.join(file_ids_df, "path", "left").withColumns(file_columns)
    )

    fallback_files_df = files_df.join(offsets_df, "file_id", "left_anti").repartition(
        get_shuffle_partitions(spark), "path"
    )
    records_df = single_line_df.union(
        materialize(
            fallback_files_df.mapInArrow(
                _read_whole_files, single_line_df.schema.toNullable()
            )
        )
    )
    return CsvFiles(
        files_df, records_df.withColumn("cells", _split_cells(col("raw_text")))
    )


def has_unclosed_quote(raw_text: Column) -> Column:
    """Return whether a record ends inside a quoted value."""
    return raw_text.contains('"') & raw_text.rlike(_UNCLOSED_QUOTE_PATTERN)


def _split_cells(raw_text: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return when(cell.rlike(rf"\A{_QUOTED_VALUE_PATTERN}\z"), unescaped).otherwise(
            cell
        )

    parsed_cells = transform(
        regexp_extract_all(concat(raw_text, lit(",")), lit(_CELL_PATTERN), 1), unquote
    )
    return when(raw_text.contains('"'), parsed_cells).otherwise(split(raw_text, ","))


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's offset (`shift`) from `serial` to record number, for files with one record per line."""
    splits_df = lines_df.groupBy("file_id", "piece").agg(
        count("*").alias("n_lines"),
        F.max("serial").alias("last"),
        bool_or(has_unclosed_quote(col("raw_text"))).alias("is_open"),
    )
    file_window = Window.partitionBy("file_id")
    offset = F.sum("n_lines").over(file_window.orderBy("piece")) - col("last")
    offsets_df = splits_df.withColumns(
        {"shift": offset, "is_plain": ~bool_or("is_open").over(file_window)}
    )
    return offsets_df.filter("is_plain").select("file_id", "piece", "shift")


def _list_files(
    folder: str, _batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = files.resolve_arrow_path(folder)
    root_info = filesystem.get_file_info(path)
    file_infos = (
        [root_info]
        if root_info.is_file
        else filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    )
    visible_infos = (
        info
        for info in file_infos
        if not _HIDDEN_FOLDER_PATTERN.search(info.path.removeprefix(path))
    )
    for chunk in batched(
        (
            info
            for info in visible_infos
            if info.is_file and info.path.endswith(_SUFFIX)
        ),
        _RECORDS_PER_BATCH,
    ):
        mtimes = pa.array([info.mtime_ns // 1000 for info in chunk], pa.timestamp("us"))
        yield pa.record_batch(
            {
                "path": [folder + info.path.removeprefix(path) for info in chunk],
                "modified_at": mtimes,
            }
        )


def _read_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = files.resolve_arrow_path(file["path"])
        with io.TextIOWrapper(
            filesystem.open_input_stream(path), "utf-8-sig", "replace", newline=""
        ) as lines:
            for chunk in batched(
                enumerate(_join_multiline_records(lines), 1), _RECORDS_PER_BATCH
            ):
                columns = [[file["file_id"]] * len(chunk), *zip(*chunk)]
                yield pa.record_batch(
                    columns, names=["file_id", "record_no", "raw_text"]
                )


def _join_multiline_records(lines: Iterable[str]) -> Iterator[str]:
    """Group lines into CSV records. The input lines must include their line terminators."""
    lines, lookahead, match_unclosed_quote = (
        iter(lines),
        deque(),
        re.compile(_UNCLOSED_QUOTE_PATTERN).match,
    )

    def has_line(index: int) -> bool:
        lookahead.extend(islice(lines, index >= len(lookahead)))
        return index < len(lookahead)

    while has_line(0):
        n_lines = 1
        if match_unclosed_quote(lookahead[0]):
            # A continuation line starts inside a quoted value, so prepend an opening quote before matching.
            closing_indices = (
                n
                for n in range(1, MAX_LINES_PER_RECORD)
                if has_line(n) and not match_unclosed_quote(f'"{lookahead[n]}')
            )
            n_lines = next(closing_indices, 0) + 1
        yield "".join(lookahead.popleft() for _ in range(n_lines)).rstrip("\r\n")
