"""Queries that validate raw prices and load them into the price store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsdrift.operators import price_frames, price_lines
from newsdrift.plans import price_loads
from newsdrift.queries.trial import ScratchStore, is_inserted_or_updated
from newsdrift.queries.views import load_tables
from newsdrift.schemas import CHANGE_TYPE_COLUMN, PRICES
from newsdrift.sources.inputs import load


def clean_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw price line into a typed bar with its validation result."""
    downloads_df, universe_df = load_tables(
        spark, data_dir, "price_downloads", "universe"
    )
    return price_lines.clean_lines(
        price_lines.deduplicate_lines(downloads_df), universe_df
    ).drop("fetched_at")


def check_price_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header layout and missing required fields of each raw price frame."""
    inspected_df = price_frames.inspect_frames(load(spark, data_dir, "price_frames"))
    return inspected_df.select(
        "frame_id", "ticker", "layout", "missing_fields", "accepted"
    ).distinct()


def price_frame_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the accepted frames into a long-format table of bars for the requested tickers."""
    frames_df = price_frames.deduplicate_frames(load(spark, data_dir, "price_frames"))
    return price_frames.unstack_frames(price_frames.inspect_frames(frames_df))


def price_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load outcomes for the raw price lines per ticker, including the number of restated closes ignored."""
    return price_lines.reconcile_lines(
        *load_tables(spark, data_dir, "price_downloads", "universe", "prices")
    )


def frame_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw frames a load skips and why, and the load outcomes for the bars in the remaining frames."""
    return price_frames.reconcile_frames(
        *load_tables(spark, data_dir, "price_frames", "universe", "prices")
    )


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw price lines and return the price table with inserted bars flagged."""
    scratch = ScratchStore(spark, data_dir, "prices")
    price_loads.load_downloads(
        spark,
        scratch.input("universe"),
        scratch.input("price_downloads"),
        scratch.store,
    )
    return scratch.read("prices").select(
        *PRICES.names, is_inserted_or_updated().alias("is_new")
    )


def load_price_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw price frames and return the price table with inserted bars flagged."""
    scratch = ScratchStore(spark, data_dir, "prices")
    price_loads.load_frames(
        spark, scratch.input("universe"), scratch.input("price_frames"), scratch.store
    )
    return scratch.read("prices").select(
        *PRICES.names, is_inserted_or_updated().alias("is_new")
    )


def upsert_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest download of each bar and return the price table with merge outcomes and previous closes."""
    scratch = ScratchStore(spark, data_dir, "prices")
    price_loads.merge_restated_downloads(
        spark,
        scratch.input("universe"),
        scratch.input("price_downloads"),
        scratch.store,
    )
    merged_df = scratch.read("prices", *price_lines.BAR_VALUES).withColumnRenamed(
        CHANGE_TYPE_COLUMN, "outcome"
    )
    return merged_df.withColumn("previous_close", col("before.close")).drop(
        "id", "before"
    )
