"""Streaming ingestion of feed files into the article store, with a per-file ingestion log.

As in `loads`, an article is superseded by an entry with the same URL that is earlier in polling order, however late
it arrives. The log lists the entries from each file that are retained in the store, and superseded entries are
removed from that list. They can only be identified before the store is updated, so the log is committed first,
together with the batch id. A retried batch then repeats only the store upsert, which is idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from newsdrift.operators.feed_files import (
    FILE_KEY,
    first_entry_per_url,
    polling_order,
    read_dialect_files,
    read_files,
)
from newsdrift.plans.loading import (
    upsert_preserving_ids,
    find_upsert_changes,
    join_existing_rows,
)
from newsdrift.schemas import (
    ARTICLE_KEY,
    ARTICLES,
    CHANGE_TYPE_COLUMN,
    ENTRY_ARRIVAL,
    INSERTED,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    UPDATED,
    build_schema,
)
from newsdrift.scratch import materialize
from newsdrift.sources.store import article_table
from newsdrift.sources.table import Table
from newsdrift.streaming.runner import (
    BatchCallback,
    get_batch_commit_metadata,
    build_foreach_batch_writer,
    log_counts,
)

_ARTICLES_WITH_LINEAGE = build_schema(ARTICLES, arrival=ENTRY_ARRIVAL, file_name=STRING)
_RETAINED_ENTRIES = ArrayType(build_schema(entry_seq=INT, published_at=TIMESTAMP_NTZ))
_FILE_LOG = build_schema(
    feed_seq=LONG,
    file_name=STRING,
    outcome=STRING,
    n_entries=LONG,
    standing=_RETAINED_ENTRIES,
)


def load_landing_files(
    documents: DataFrame,
    feeds: DataFrame,
    store: str,
    log: str,
    report: BatchCallback = log_counts,
    dialects: bool = False,
) -> DataStreamWriter:
    """Build a writer that upserts a stream of feed files into the article store and records them in the `log` table.

    Each batch reports counts of files, entries, and inserted and updated articles. With `dialects`, files are parsed
    the same way as in `ingest_dialects`.
    """
    spark = documents.sparkSession

    def upsert_batch(batch: DataFrame, batch_id: int) -> dict:
        articles = article_table(spark, store, _ARTICLES_WITH_LINEAGE)
        file_log = _log_table(spark, log)
        parsed = read_dialect_files(batch, feeds) if dialects else read_files(batch)
        is_earlier = col("stored.arrival").isNotNull() & (
            polling_order() < polling_order("stored")
        )
        deduplicated = first_entry_per_url(parsed.candidates(feeds))
        stored_columns = ["id", "arrival", "file_name"]
        changes = materialize(
            find_upsert_changes(
                articles, deduplicated, ARTICLE_KEY, stored_columns, is_earlier
            )
        )

        if metadata := get_batch_commit_metadata(file_log, batch_id):
            change_counts = changes.agg(
                *(
                    count_if(col(CHANGE_TYPE_COLUMN) == change_type).alias(change_type)
                    for change_type in (INSERTED, UPDATED)
                )
            ).first()
            log_rows = _build_new_file_log_rows(parsed.files, changes)
            if change_counts[UPDATED]:
                log_rows = log_rows.unionByName(
                    _revise_superseded_log_rows(file_log, changes)
                )
            file_log.merge(
                log_rows, metadata | {"counts": parsed.tally() | change_counts.asDict()}
            )
        file_log.settle()
        upsert_preserving_ids(articles, changes, ARTICLE_KEY)
        return file_log.notes["counts"]

    return build_foreach_batch_writer(documents, upsert_batch, report)


def read_file_log(spark: SparkSession, log: str) -> DataFrame:
    """Read the ingestion log: each file's outcome, entry count and number of articles retained in the store."""
    n_inserted = zeroifnull(array_size("standing")).cast("bigint")
    return (
        _log_table(spark, log)
        .read()
        .select(
            *FILE_KEY,
            "outcome",
            "n_entries",
            n_inserted.alias("n_inserted"),
            (col("n_entries") - n_inserted).alias("n_ignored"),
            array_max("standing.published_at").alias("newest_published"),
        )
    )


def _log_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, _FILE_LOG, FILE_KEY)


def _build_new_file_log_rows(files: DataFrame, changes: DataFrame) -> DataFrame:
    retained_entries = sort_array(
        collect_list(struct("arrival.entry_seq", "published_at"))
    ).alias("standing")
    return files.join(
        changes.groupBy(*FILE_KEY).agg(retained_entries), FILE_KEY, "left"
    ).withColumn(CHANGE_TYPE_COLUMN, lit(INSERTED))


def _revise_superseded_log_rows(file_log: Table, changes: DataFrame) -> DataFrame:
    def is_retained(entry: Column) -> Column:
        return ~array_contains("lost", entry["entry_seq"])

    superseded = changes.filter(col(CHANGE_TYPE_COLUMN) == UPDATED).select(
        "stored.arrival.*", "stored.file_name"
    )
    superseded_by_file = (
        superseded.dropna(subset=FILE_KEY)
        .groupBy(*FILE_KEY)
        .agg(collect_list("entry_seq").alias("lost"))
    )
    column_updates = {
        "standing": F.filter("standing", is_retained),
        CHANGE_TYPE_COLUMN: lit(UPDATED),
    }
    return (
        join_existing_rows(file_log, superseded_by_file, FILE_KEY)
        .withColumns(column_updates)
        .drop("lost")
    )
