"""Read feed documents from landing folders, one folder per feed.

The folder name comes from the feed's `folder` column if present, otherwise from `feed_seq`. Every file directly inside
it is a document, regardless of its name, and is decoded using its declared encoding. `fetched_at` and `document_id` are
parsed from names like `2025-10-20T03:00:00.000000_17.xml` (colons optional) or `17.xml`. They default to the file's
modification time and a hash of its name.

A missing folder is treated as empty, and a file deleted after listing is skipped. A failed read is retried and then
fails the job, so an I/O error is never reported as an unparseable feed.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_extract, xxhash64

from newsdrift.functions.times import parse_filename_time
from newsdrift.session import get_shuffle_partitions
from newsdrift.sources import files
from newsdrift.sources.feed_source import FeedFolderSource

_POLL_NUMBER_PATTERN = r"(?:\A|_)(-?\d+)(?:\.\w+)?\z"


def read_feed_folders(
    spark: SparkSession, root: str, feeds: DataFrame, encoding: str | None = None
) -> DataFrame:
    """Read one document, with its `file_name`, per file in the configured feed folders under `root`."""
    options = _build_source_options(spark, root, feeds) | (
        {"encoding": encoding} if encoding else {}
    )
    return _to_documents(spark.read.load(format=FeedFolderSource.name(), **options))


def stream_feed_folders(
    spark: SparkSession,
    root: str,
    feeds: DataFrame,
    checkpoint_dir: str,
    min_file_age_seconds: float = 0,
) -> DataFrame:
    """Stream each feed document exactly once, tracking seen files under the job's `checkpoint_dir`.

    If files are written in place rather than moved in atomically, set `min_file_age_seconds` to avoid partial reads.
    """
    stream_options = {
        "ledger": files.qualify_path(spark, f"{checkpoint_dir}/ledger"),
        "quiet_seconds": min_file_age_seconds,
    }
    options = _build_source_options(spark, root, feeds) | stream_options
    return _to_documents(
        spark.readStream.load(format=FeedFolderSource.name(), **options)
    )


def _build_source_options(spark: SparkSession, root: str, feeds: DataFrame) -> dict:
    spark.dataSource.register(FeedFolderSource)
    folder_col = (
        col("folder") if "folder" in feeds.columns else col("feed_seq").cast("string")
    )
    folder_rows, root = feeds.groupBy(folder_col).agg(
        F.min("feed_seq")
    ).collect(), files.qualify_path(spark, root)
    feed_seq_by_folder = {f"{root}/{name}": feed_seq for name, feed_seq in folder_rows}
    return {
        "folders": json.dumps(feed_seq_by_folder),
        "tasks": get_shuffle_partitions(spark),
    }


def _to_documents(files_df: DataFrame) -> DataFrame:
    poll_number = regexp_extract("file_name", _POLL_NUMBER_PATTERN, 1).try_cast(
        "bigint"
    )
    return files_df.select(
        coalesce(poll_number, xxhash64("file_name")).alias("document_id"),
        "feed_seq",
        coalesce(parse_filename_time(col("file_name")), "modified_at").alias(
            "fetched_at"
        ),
        "body",
        "file_name",
    )
