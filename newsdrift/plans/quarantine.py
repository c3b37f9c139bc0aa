"""Validate price files and quarantine malformed lines to prevent silent data loss."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, inline

from newsdrift.operators.price_faults import validate_lines
from newsdrift.operators.price_lines import LOOKBACK_DAYS
from newsdrift.schemas import PRICE_DOWNLOADS
from newsdrift.scratch import materialize
from newsdrift.session import run_concurrently
from newsdrift.sources.config import read_universe
from newsdrift.sources.price_csv import read_all_price_lines
from newsdrift.sources.table import Table

_LOCATION_COLUMNS = ["path", "record_no", "download_id", "line_no"]


def screen_price_files(
    spark: SparkSession,
    universe: str,
    folder: str,
    output: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> dict:
    """Parse a folder of CSV price files into typed bars, quarantining invalid lines instead of failing the job.

    Overwrites three tables in `output`: `bars` (accepted lines), `quarantine` (rejected lines with their location,
    raw text and validation errors) and `faults` (one row per error on any line). Raises RuntimeError if the accepted
    and rejected lines written do not add up to the lines read. Returns all of these counts.
    """
    lines, skipped_files = read_all_price_lines(spark, folder)
    validated = materialize(
        validate_lines(lines, read_universe(spark, universe), lookback_days)
    )
    tables = {
        "bars": validated.filter(~col("rejected")).select(*PRICE_DOWNLOADS.names),
        "quarantine": validated.filter("rejected").select(
            *_LOCATION_COLUMNS, "raw_text", "faults"
        ),
        "faults": validated.select(*_LOCATION_COLUMNS, inline("faults"), "rejected"),
    }
    writes = (
        partial(Table(spark, f"{output}/{name}").replace, df)
        for name, df in tables.items()
    )
    n_accepted, n_rejected, n_errors, n_lines, n_skipped = run_concurrently(
        spark, *writes, lines.count, skipped_files.count
    )
    if n_accepted + n_rejected != n_lines:
        raise RuntimeError(
            f"Of {n_lines} lines read, {n_accepted} were accepted and {n_rejected} rejected"
        )
    return {
        "lines": n_lines,
        "accepted": n_accepted,
        "rejected": n_rejected,
        "faults": n_errors,
        "unusable_files": n_skipped,
    }
