"""An index that maps keys to the monthly partitions that may contain them, for partition pruning.

An article's month cannot be derived from its URL, so checking for existing URLs would scan the full history. The
index instead stores an eight-byte key hash per row, partitioned by the row's month and bucketed so that joins need
no shuffle or sort. Only the matching partitions of the table are then read, and the actual keys are compared there.
A hash collision therefore costs an extra partition scan but never drops a row.

The index records which files it covers. A partition that has changed since then is assumed to contain any key, so an
interrupted job, a repair or an external write slows lookups until the next `update` but does not affect correctness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trunc, xxhash64
from pyspark.sql.types import DateType

from newsdrift import limits
from newsdrift.functions.times import to_day
from newsdrift.schemas import LONG, build_schema
from newsdrift.sources.layouts import (
    MonthlyBucketedTable,
    MonthlyTable,
    declare_bucketing,
    open_table,
)
from newsdrift.sources.table import Table

_INDEX_SCHEMA = build_schema(key_hash=LONG, month=DateType())


class KeyIndex:
    """An index on the `key` columns of a `table`. Its `entries` are stored next to the table, in `LOCATION.keys`."""

    def __init__(
        self, table: MonthlyTable, key: Sequence[str], entries: MonthlyBucketedTable
    ):
        self.table = table
        self.key = list(key)
        self.entries = entries

    @property
    def outdated_periods(self) -> list[str]:
        """The table partitions whose files have changed since the last `update`."""
        return self.table.changed_since(self.entries.notes.get("months", {}))

    def entries_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the index entries that match the key hashes of a materialized batch."""
        hashes_df = batch_df.select(key_hash(self.key))
        lookup_df = self.entries.in_buckets(hashes_df)
        if hashes_df.count() <= limits.MAX_BROADCAST_KEYS * self.entries.n_buckets:
            # Use the batch as the build side: each task holds its bucket in memory and streams the index entries.
            lookup_df = lookup_df.hint("shuffle_hash")
        return self.entries.read_buckets_for(hashes_df).join(
            lookup_df, "key_hash", "left_semi"
        )

    def periods_for(self, batch_df: DataFrame) -> list[str]:
        """Return the partitions that may contain keys from a materialized batch, without writing anything."""
        return sorted(
            {
                *self.entries.periods_in(self.entries_for(batch_df)),
                *self.outdated_periods,
            }
        )

    def update(self) -> int:
        """Index appended rows, or fall back to reindexing the changed partitions; return the number of rows indexed.

        Only the table's writer may call this.
        """
        metadata = {
            "key": self.key,
            "files": self.table.fingerprint,
            "months": self.table.periods,
        }
        if self.entries.notes == metadata:
            self.entries.settle()
            return 0
        if (
            appended_df := self.table.appended_since(self.entries.notes.get("files"))
        ) is not None:
            return self.entries.append(self._entries_of(appended_df), metadata)
        stale_periods = self.outdated_periods
        entries = self._entries_of(self.table.read_periods(stale_periods))
        return self.entries.replace(
            entries, notes=metadata, within=self.entries.files_of(stale_periods)
        )

    def _entries_of(self, df: DataFrame) -> DataFrame:
        return df.select(
            key_hash(self.key), trunc(to_day(self.table.time), "month").alias("month")
        )


def key_hash(key: Sequence[str]) -> Column:
    """Return the 64-bit hash of the key columns, as stored in the index."""
    return xxhash64(*key).alias("key_hash")


def create_index(table: Table, key: Sequence[str], n_buckets: int) -> int:
    """Create or update a table's index and return the number of rows indexed.

    Raises ValueError if the table is not partitioned by month, or has an index with a different key or bucket count.
    """
    if not isinstance(table, MonthlyTable):
        raise ValueError(
            f"{table.location} is not kept by month, so an index of its months would save nothing"
        )
    declare_bucketing(
        table.spark,
        _get_index_location(table),
        ["key_hash"],
        n_buckets,
        within_month_of="month",
    )
    entries = open_table(table.spark, _get_index_location(table), _INDEX_SCHEMA)
    if entries.notes.get("key", list(key)) != list(key):
        raise ValueError(
            f"{table.location} already has an index on {entries.notes['key']}"
        )
    return KeyIndex(table, key, entries).update()


def find_index(table: Table) -> KeyIndex | None:
    """Return the table's index, or None if it is not indexed."""
    if not isinstance(table, MonthlyTable):
        return None
    entries = open_table(table.spark, _get_index_location(table), _INDEX_SCHEMA)
    return (
        KeyIndex(table, entries.notes["key"], entries)
        if "key" in entries.notes
        else None
    )


def _get_index_location(table: Table) -> str:
    return f"{table.location}.keys"
