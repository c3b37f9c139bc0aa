"""Streaming job that computes articles' pending forward returns as price bars arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from newsdrift.operators.merge import first_per_key
from newsdrift.operators.tags import explode_tags
from newsdrift.plans.datasets import merge_price_updates
from newsdrift.plans.loading import filter_new_keys
from newsdrift.schemas import (
    DOUBLE,
    FORWARD_RETURNS,
    HORIZONS,
    LONG,
    PRICE_KEY,
    RETURNS_KEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from newsdrift.sources.layouts import MonthlyTable
from newsdrift.sources.store import TIMED_RETURNS_KEY
from newsdrift.streaming.runner import (
    BatchCallback,
    build_foreach_batch_writer,
    log_counts,
)

_CLOSES = build_schema(id=LONG, ticker=STRING, date=TIMESTAMP_NTZ, close=DOUBLE)
_RETURNS = build_schema(
    build_schema(article_id=LONG, ticker=STRING, published_at=TIMESTAMP_NTZ),
    FORWARD_RETURNS,
)


def mature_returns(
    bars: DataFrame,
    articles: DataFrame,
    output: str,
    report: BatchCallback = log_counts,
) -> DataStreamWriter:
    """Build a writer that maintains tables of closing prices and their derived returns under `output`.

    Both tables are partitioned by month, and each batch reads and rewrites only the partitions its bars can affect. A
    late bar corrects any returns for which it is a closer match. The returns table tracks which closes it reflects, so
    retrying the batch recovers from a failure between the two writes. `articles` must not change while `output` is in
    use; see `pairs` for streaming articles as well.
    """
    spark = bars.sparkSession
    tags = explode_tags(articles)

    def upsert_batch(batch: DataFrame, _batch_id: int) -> dict:
        closes = MonthlyTable(
            spark, f"{output}/closes", _CLOSES, PRICE_KEY, time="date"
        )
        closes.append(
            filter_new_keys(
                closes,
                first_per_key(batch.select(*_CLOSES.names), PRICE_KEY, "id"),
                PRICE_KEY,
            )
        )
        return merge_price_updates(_returns_table(spark, output), tags, closes)

    return build_foreach_batch_writer(bars, upsert_batch, report)


def read_matured_returns(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of `mature_returns`: one row per article, ticker and horizon whose end bar has arrived."""
    horizons = [
        struct(
            lit(days).alias("horizon"),
            col("p0_date").alias("base_date"),
            col(f"p{days}_date").alias("end_date"),
            col(f"ret_{days}d").alias("forward_return"),
        )
        for days in HORIZONS
    ]
    returns = _returns_table(spark, output).read()
    return returns.select(*RETURNS_KEY, inline(array(*horizons))).filter(
        col("end_date").isNotNull()
    )


def _returns_table(spark: SparkSession, output: str) -> MonthlyTable:
    return MonthlyTable(
        spark, f"{output}/returns", _RETURNS, TIMED_RETURNS_KEY, time="published_at"
    )
