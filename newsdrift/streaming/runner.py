"""Utilities for streaming from a landing directory, running streaming jobs and replaying tables through them."""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from newsdrift.scratch import new_scratch_path
from newsdrift.sources import files
from newsdrift.sources.table import Table

logger = logging.getLogger(__name__)

# Called with the id and counts of each micro-batch.
BatchCallback = Callable[[int, dict], None]

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"


def log_counts(batch_id: int, counts: dict) -> None:
    """Log a batch's counts. This is the default batch callback."""
    logger.info("Batch %d: %s", batch_id, counts)


class BatchCountReporter:
    """Batch callback that logs each batch and accumulates the run's totals in `counts`."""

    def __init__(self):
        self.counts = Counter(batches=0)

    def __call__(self, batch_id: int, counts: dict) -> None:
        log_counts(batch_id, counts)
        self.counts.update(counts, batches=1)


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using an explicit schema."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(landing_dir)


def build_foreach_batch_writer(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], dict],
    report: BatchCallback,
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` on each micro-batch and passes the returned counts to `report`."""
    return stream.writeStream.foreachBatch(
        lambda batch, batch_id: report(batch_id, process_batch(batch, batch_id))
    )


@contextmanager
def adaptive_plans(batch: DataFrame, spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the parent session's adaptive query execution (AQE) setting to a materialized batch.

    Spark disables AQE for stateful streams and then ignores `rebalance`, so every task writes to every month partition.
    """
    batch_conf = batch.sparkSession.conf
    original_aqe = batch_conf.get(_AQE_ENABLED_CONF)
    batch_conf.set(_AQE_ENABLED_CONF, spark.conf.get(_AQE_ENABLED_CONF))
    try:
        yield
    finally:
        batch_conf.set(_AQE_ENABLED_CONF, original_aqe)


def run(
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
    by_polling: bool = False,
) -> None:
    """Process all available data or, given a trigger `interval` such as '1 minute', run until stopped.

    Python data sources cannot report up front how much data is available, so they need `by_polling` to catch up.
    """
    if by_polling and not interval:
        query = writer.start(checkpointLocation=checkpoint)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        triggered_writer.start(checkpointLocation=checkpoint).awaitTermination()


def run_and_sum_counts(
    build_writer: Callable[[BatchCallback], DataStreamWriter],
    checkpoint: str,
    interval: str | None = None,
    by_polling: bool = False,
) -> dict:
    """Run a streaming job and return its counts summed across all batches."""
    reporter = BatchCountReporter()
    run(build_writer(reporter), checkpoint, interval, by_polling)
    return dict(reporter.counts)


def get_batch_commit_metadata(table: Table, batch_id: int) -> dict | None:
    """Return the metadata to commit with a batch's write, or None if the batch was already committed to the table.

    The metadata binds the table to the checkpoint of the first stream that wrote it; other streams raise ValueError.
    """
    stream_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if table.notes.get("stream_id", stream_id) != stream_id:
        raise ValueError(
            f"{table.location} belongs to a stream with another checkpoint."
        )
    return (
        {"stream_id": stream_id, "batch_id": batch_id}
        if batch_id > table.notes.get("batch_id", -1)
        else None
    )


def build_idempotent_writer(
    stream: DataFrame,
    open_table: Callable[[], Table],
    write_batch: Callable[[Table, DataFrame, dict], object],
) -> DataStreamWriter:
    """Build an idempotent writer for running totals, which would otherwise double-count a retried batch.

    `write_batch(table, batch, metadata)` must commit the metadata from `get_batch_commit_metadata` with its write, so
    that batches Spark retries after a restart are detected and skipped.
    """

    def write_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        table = open_table()
        table.settle()
        if metadata := get_batch_commit_metadata(table, batch_id):
            write_batch(table, batch, metadata)

    return stream.writeStream.foreachBatch(write_if_uncommitted)


def replay(
    df: DataFrame,
    order_column: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    n_waves: int = 3,
) -> None:
    """Replay a DataFrame through a streaming job to backfill the job's tables.

    Rows are range-partitioned by `order_column` into similarly sized chunks (waves). Each wave is landed in the shared
    scratch directory; the job then resumes from its checkpoint and stops, like a scheduled run.
    """
    replay_streams([(df, order_column)], build_writer, n_waves)


def replay_streams(
    tables: Sequence[tuple[DataFrame, str]],
    build_writer: Callable[..., DataStreamWriter],
    n_waves: int = 3,
) -> None:
    """Like `replay`, for a job with multiple input streams. `tables` holds (DataFrame, order column) pairs."""
    spark = tables[0][0].sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    for index, (df, order_column) in enumerate(tables):
        upper_bounds = df.agg(
            percentile_approx(
                order_column, [n / n_waves for n in range(1, n_waves + 1)], 100
            )
        ).scalar()
        wave = sum(
            (
                when(get(upper_bounds, n) < col(order_column), 1).otherwise(0)
                for n in range(n_waves - 1)
            ),
            lit(0),
        )
        df.withColumn("wave", wave).write.partitionBy("wave").parquet(
            f"{replay_dir}/waiting/{index}"
        )
        files.make_folder(spark, f"{replay_dir}/landing/{index}")

    for wave in range(n_waves):
        pending_indices = [
            index
            for index in range(len(tables))
            if files.exists(spark, f"{replay_dir}/waiting/{index}/wave={wave}")
        ]
        for index in pending_indices:
            files.move(
                spark,
                f"{replay_dir}/waiting/{index}/wave={wave}",
                f"{replay_dir}/landing/{index}/wave={wave}",
            )
        if pending_indices:
            streams = [
                read_landing_stream(spark, f"{replay_dir}/landing/{n}", df.schema)
                for n, (df, _) in enumerate(tables)
            ]
            run(build_writer(*streams), f"{replay_dir}/checkpoint")
