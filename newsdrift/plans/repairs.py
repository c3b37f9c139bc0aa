"""Repair jobs for stored articles. Each job rewrites only the files that contain the affected rows."""

from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct

from newsdrift.functions.tags import join_tags, split_tags
from newsdrift.functions.text import truncate, null_to_empty
from newsdrift.functions.times import days_before, parse_entered_time, whole_seconds
from newsdrift.operators.diagnostics import latest_tagged
from newsdrift.operators.merge import last_per_key
from newsdrift.plans.loading import join_existing_rows
from newsdrift.schemas import DATE_FIXES, LONG, TIMESTAMP_NTZ, build_schema
from newsdrift.sources.inputs import read_input
from newsdrift.sources.store import article_table
from newsdrift.sources.table import Table

AUDIT_PREVIEW_SIZE = 50

_PREVIOUS_TIMES_SCHEMA = build_schema(id=LONG, published_before=TIMESTAMP_NTZ)


def backdate_latest(
    spark: SparkSession, store: str, days: int = 1, limit: int = 5
) -> dict:
    """Backdate the latest tagged articles by `days` days so that they have next-day returns."""
    table = article_table(spark, store).require()
    return {
        "moved": len(
            _redate_latest_articles(
                table, limit, days_before(col("published_at"), days)
            )
        )
    }


def backdate_and_audit(
    spark: SparkSession, store: str, days: int = 1, limit: int = 5
) -> DataFrame:
    """Backdate the latest tagged articles, truncating to seconds, and return their old and new timestamps."""
    table = article_table(spark, store).require()
    old_times = _redate_latest_articles(
        table, limit, whole_seconds(days_before(col("published_at"), days))
    )
    backdated_df = table.read().join(
        broadcast(spark.createDataFrame(old_times, _PREVIOUS_TIMES_SCHEMA)), "id"
    )
    return backdated_df.select(
        "id",
        "published_before",
        col("published_at").alias("published_after"),
        "tickers",
        truncate("title", AUDIT_PREVIEW_SIZE).alias("title_preview"),
    )


def set_publication_time(
    spark: SparkSession, store: str, article_id: int, time: str
) -> dict:
    """Set an article's publication time from an ISO 8601 string. An unknown id is a no-op."""
    timestamp = datetime.fromisoformat(time)
    utc_time = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    table = article_table(spark, store).require()
    article_df = table.read().filter(col("id") == article_id)
    return {
        "updated": table.update(
            article_df.withColumn(
                "published_at", parse_entered_time(lit(str(utc_time)))
            )
        )
    }


def fix_dates(spark: SparkSession, fixes: str, store: str) -> dict:
    """Apply manual publication time corrections by id, ignoring unparseable timestamps and unknown ids."""
    table = article_table(spark, store).require()
    matched_df = join_existing_rows(
        table, get_latest_fixes(read_input(spark, fixes, DATE_FIXES)), ["id"]
    )
    changed_df = matched_df.filter(~col("new_time").eqNullSafe(col("published_at")))
    return {
        "updated": table.update(changed_df.withColumn("published_at", col("new_time")))
    }


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the `fix_id` and `new_time` of the most recently entered valid fix for each article `id`."""
    parsed_df = fixes.withColumn(
        "new_time", parse_entered_time(col("new_time"))
    ).withColumnRenamed("article_id", "id")
    return last_per_key(
        parsed_df.dropna(), ["id"], struct("entered_at", "fix_id")
    ).drop("entered_at")


def standardize_tags(spark: SparkSession, store: str) -> dict:
    """Trim, deduplicate and sort manually edited tag lists without changing any article's set of tags."""
    table = article_table(spark, store).require()
    normalized_tags = join_tags(split_tags("tickers"))
    nonstandard_df = table.read().filter(normalized_tags != null_to_empty("tickers"))
    return {
        "updated": table.update(nonstandard_df.withColumn("tickers", normalized_tags))
    }


def _redate_latest_articles(table: Table, limit: int, new_time: Column) -> pa.Table:
    """Update `published_at` for the latest tagged articles and return their ids and previous timestamps.

    The ids are collected first so that text columns are read only for those articles.
    """
    old_times = (
        latest_tagged(table.read(), limit)
        .select("id", "published_at")
        .toDF(*_PREVIOUS_TIMES_SCHEMA.names)
        .toArrow()
    )
    if ids := old_times["id"].to_pylist():
        table.update(
            table.read()
            .filter(col("id").isin(ids))
            .withColumn("published_at", new_time)
        )
    return old_times
