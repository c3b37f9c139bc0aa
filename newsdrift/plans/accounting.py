"""Monthly audit of the changes that jobs make to a month-partitioned store and its datasets.

Rows and files are read back and compared instead of relying on the counts that the jobs report. This requires a full
scan of the store before and after, so it is meant to run occasionally and is not part of the daily refresh.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat_ws,
    count_if,
    isnull,
    lit,
    shiftright,
    xxhash64,
)

from newsdrift.operators.merge import union_by_name
from newsdrift.schemas import PERIOD
from newsdrift.scratch import materialize
from newsdrift.sources.layouts import MonthlyTable
from newsdrift.sources.store import OUTPUTS, open_monthly_tables

_AVERAGED_COLUMNS = ("sentiment", "ret_1d")
# Union of all tables' key columns. Columns that do not belong to a row's own table are null.
_KEY = sorted({column for output in OUTPUTS.values() for column in output.key})


class Snapshot(NamedTuple):
    """The key and hash of every row, and a file fingerprint for every `dataset/period` partition."""

    rows: DataFrame
    files: dict[str, str]


def take_snapshot(spark: SparkSession, store: str) -> Snapshot:
    """Capture the current state of the store and its datasets."""
    tables = open_monthly_tables(spark, store)
    return Snapshot(materialize(_compute_row_digests(tables)), _fingerprints(tables))


def changes_since(spark: SparkSession, store: str, before: Snapshot) -> DataFrame:
    """Count the keys inserted, updated and removed since the snapshot, per dataset and period with rows in either state.

    Also reports the current row count, the mean sentiment and next-day return where the dataset has those columns,
    and whether the partition's files are `untouched`.
    """
    tables = open_monthly_tables(spark, store)
    current_rows = union_by_name(
        *(
            table.read_partitioned().withColumn("dataset", lit(name))
            for name, table in tables.items()
        )
    )
    audit_rows = union_by_name(
        _changed_keys(before.rows, _compute_row_digests(tables)),
        current_rows.select("dataset", PERIOD, *_AVERAGED_COLUMNS),
    )
    unchanged_partitions = [
        name for name, _ in before.files.items() & _fingerprints(tables).items()
    ]
    return audit_rows.groupBy("dataset", PERIOD).agg(
        count_if(~col("was_there")).alias("n_inserted"),
        count_if(col("was_there") & col("is_there")).alias("n_updated"),
        count_if(~col("is_there")).alias("n_removed"),
        count_if(col("is_there").isNull()).alias("n_rows"),
        *(
            F.round(avg(column), 12).alias(f"mean_{column}")
            for column in _AVERAGED_COLUMNS
        ),
        concat_ws("/", "dataset", PERIOD).isin(unchanged_partitions).alias("untouched"),
    )


def _changed_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys whose digests differ, with flags for presence in `old` (`was_there`) and `new` (`is_there`)."""
    rows = union_by_name(
        old.withColumn("sign", lit(-1)), new.withColumn("sign", lit(1))
    )
    sign = col("sign")
    # Equal hashes cancel out. Summing the 32-bit halves separately is as exact as a decimal sum and much faster.
    high_sum, low_sum = (
        F.sum(sign * half)
        for half in (shiftright("hash", 32), col("hash").bitwiseAND(2**32 - 1))
    )
    # A key's old and new rows never start in the same task, so partial aggregation before the shuffle would not help.
    key = ["dataset", PERIOD, *_KEY]
    grouped = rows.repartition(*key).groupBy(*key)
    hash_differs = ((high_sum != 0) | (low_sum != 0)).alias("differs")
    keys = grouped.agg(
        bool_or(sign < 0).alias("was_there"),
        bool_or(sign > 0).alias("is_there"),
        hash_differs,
    )
    return keys.filter("differs OR was_there != is_there").select(
        "dataset", PERIOD, "was_there", "is_there"
    )


def _compute_row_digests(tables: dict[str, MonthlyTable]) -> DataFrame:
    def hash_table_rows(name: str) -> DataFrame:
        columns = OUTPUTS[name].schema.names
        digest = xxhash64(*columns, *map(isnull, columns)).alias("hash")
        return (
            tables[name]
            .read_partitioned()
            .select(lit(name).alias("dataset"), PERIOD, *OUTPUTS[name].key, digest)
        )

    return union_by_name(*map(hash_table_rows, tables))


def _fingerprints(tables: dict[str, MonthlyTable]) -> dict[str, str]:
    return {
        f"{name}/{period}": fingerprint
        for name, table in tables.items()
        for period, fingerprint in table.periods.items()
    }
