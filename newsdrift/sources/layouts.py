"""Partitioned and bucketed table layouts that limit the files touched by a small load or update.

*Monthly partitioning* stores files in `period=YYYY-MM` directories. Time filters prune whole partitions, and a write
leaves other months untouched. *Bucketing* stores the keys of a single hash bucket in each file, in sorted order. A join
on that key then avoids shuffling the table, regardless of the size of the other side. The two can be combined.

A layout is declared once, before the first write, in a metadata file inside the table directory. Every job opens its
tables through `open_table`, so it works with any layout.
"""

import hashlib
import json
import posixpath
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from newsdrift import limits
from newsdrift.functions.times import to_day, to_month
from newsdrift.schemas import (
    CHANGE_TYPE_COLUMN,
    NO_PERIOD,
    PERIOD,
    STRING,
    UNCHANGED,
    build_schema,
)
from newsdrift.sources import files
from newsdrift.sources.table import LAYOUT_FILE, Table

_PERIOD_FOLDER_PATTERN = re.compile(f"{PERIOD}=[^/]+")
_BUCKET_NUMBER_PATTERN = re.compile(r"_\d+(?=\.[^/]*\Z)")


def open_table(
    spark: SparkSession,
    location: str,
    schema: StructType | None = None,
    key: Sequence[str] = (),
) -> Table:
    """Open the table at `location` using its declared layout."""
    match _read_layout(spark, location):
        case {"month_of": time, "bucket_by": columns, "buckets": n_buckets}:
            return MonthlyBucketedTable(
                spark,
                location,
                schema,
                key,
                time=time,
                bucket_by=columns,
                n_buckets=n_buckets,
            )
        case {"month_of": time}:
            return MonthlyTable(spark, location, schema, key, time=time)
        case {"bucket_by": columns, "buckets": n_buckets}:
            return BucketedTable(
                spark, location, schema, key, bucket_by=columns, n_buckets=n_buckets
            )
    return Table(spark, location, schema, key)


def declare_monthly_partitioning(spark: SparkSession, location: str, time: str) -> None:
    """Declare a table as partitioned by the month of column `time`. Raises ValueError if it has a different layout."""
    _declare_layout(spark, location, {"month_of": time})


def declare_bucketing(
    spark: SparkSession,
    location: str,
    bucket_by: Sequence[str],
    n_buckets: int,
    within_month_of: str | None = None,
) -> None:
    """Declare a table as hash-bucketed by the given columns, optionally within monthly partitions.

    Raises ValueError if it has a different layout.
    """
    partitioning = {"month_of": within_month_of} if within_month_of else {}
    _declare_layout(
        spark,
        location,
        partitioning | {"bucket_by": list(bucket_by), "buckets": n_buckets},
    )


def to_month_partition(time: str) -> Column:
    """Return the partition value for a time column: its month as `YYYY-MM`, or 'none' for null."""
    return coalesce(to_month(time), lit(NO_PERIOD)).alias(PERIOD)


class MonthlyTable(Table):
    """A table partitioned by the month of its `time` column.

    If that column is part of the `key`, a merge scans only the partitions of the changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None,
        key: Sequence[str],
        time: str,
        **buckets,
    ):
        self.time = time
        super().__init__(spark, location, schema, key, **buckets)

    @property
    def periods(self) -> dict[str, str]:
        """A mapping from each period that has files to the fingerprint of those files."""
        return {
            period: self._fingerprints(names)[-1]
            for period, names in self._files_by_period().items()
        }

    def changed_since(self, snapshot: dict[str, str]) -> list[str]:
        """Return the periods whose files have changed since `snapshot`, an earlier value of `periods`."""
        return sorted({period for period, _ in snapshot.items() ^ self.periods.items()})

    def rewritten_since(self, snapshot: dict[str, str]) -> list[str]:
        """Return the periods from `changed_since` whose changes were not append-only."""
        history = {
            period: self._fingerprints(names)
            for period, names in self._files_by_period().items()
        }
        return sorted(
            period
            for period, fingerprint in snapshot.items()
            if fingerprint not in history.get(period, [])
        )

    def files_of(self, periods: Iterable[str]) -> list[str]:
        """Return the names of the files in the given periods."""
        files_by_period = self._files_by_period()
        return [name for period in periods for name in files_by_period.get(period, [])]

    def periods_in(self, df: DataFrame) -> list[str]:
        """Return the distinct periods in `df`. There is only one per calendar month, so they are safe to collect."""
        return [
            period
            for (period,) in df.select(to_month_partition(self.time))
            .distinct()
            .collect()
        ]

    def read(self) -> DataFrame:
        return self.read_partitioned().drop(PERIOD)

    def read_partitioned(self) -> DataFrame:
        if self.exists and self.is_settled:
            return self.spark.read.schema(
                build_schema(self.schema, **{PERIOD: STRING})
            ).parquet(self.location)
        return self.read_files(self.file_names).select(
            "*", to_month_partition(self.time)
        )

    def read_periods(self, periods: Iterable[str]) -> DataFrame:
        """Read the given periods, pruning all other partitions."""
        return (
            self.read_partitioned().filter(col(PERIOD).isin(list(periods))).drop(PERIOD)
        )

    def ordered(self, df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        return df

    def _distribute(self, df: DataFrame) -> DataFrame:
        # Cluster rows by day so that updating a few days rewrites only a few files, even within their month.
        # Spark splits any day that is too large for one task.
        return (
            _nullify_unchanged_values(df, [self.time])
            .withColumn("_day", to_day(self.time))
            .hint("rebalance", "_day")
            .drop("_day")
        )

    def _save(self, df: DataFrame, output_dir: str, *partition_by: str) -> None:
        sorted_df = df.select("*", to_month_partition(self.time)).sortWithinPartitions(
            *partition_by, PERIOD, self.time
        )
        super()._save(sorted_df, output_dir, *partition_by, PERIOD)

    def _name_for(self, staged_file: str, stem: str) -> str:
        partition_match = _PERIOD_FOLDER_PATTERN.search(staged_file)
        return f"{partition_match[0] if partition_match else f'{PERIOD}={NO_PERIOD}'}/{super()._name_for(staged_file, stem)}"

    def _files_that_may_hold(self, keys_df: DataFrame) -> list[str]:
        return (
            self.files_of(self.periods_in(keys_df))
            if self.time in self.key
            else self.file_names
        )

    def _files_by_period(self) -> dict[str, list[str]]:
        files_by_period = defaultdict(list)
        for name in self.file_names:
            files_by_period[posixpath.dirname(name).removeprefix(f"{PERIOD}=")].append(
                name
            )
        return dict(files_by_period)


class BucketedTable(Table):
    """A table hashed into `n_buckets` buckets on the `bucket_by` columns, with each file sorted by those columns.

    Spark reads bucketing metadata only from its catalog, so the table is registered as an external table on read.
    Every write adds one file to each bucket it has rows for, or several if there are many rows; `compact_store`
    compacts the small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None,
        key: Sequence[str],
        bucket_by: Sequence[str],
        n_buckets: int,
    ):
        self.bucket_by = list(bucket_by)
        self.n_buckets = n_buckets
        super().__init__(spark, location, schema, key)

    def read_buckets(self) -> DataFrame:
        """Read the current rows through the catalog so that Spark can use the bucketing."""
        if not (self.exists and self.is_settled):
            return self.read()
        bucket_columns = ", ".join(self.bucket_by)
        table_ddl = (
            f"({self.schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true)"
            f" CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {self.n_buckets} BUCKETS"
            f" LOCATION {to_sql_literal(files.qualify_path(self.spark, self.location))}"
        )
        table_name = (
            f"newsdrift_buckets_{hashlib.sha256(table_ddl.encode()).hexdigest()[:16]}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def read_buckets_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows of `read_buckets` that may match a batch.

        For a small batch, the keys are pushed down to the scan, which then skips the other buckets and most pages
        of the sorted files.
        """
        first_column = self.bucket_by[0]
        keys = [
            value
            for (value,) in batch_df.select(first_column).take(
                limits.MAX_LOOKUP_KEYS + 1
            )
        ]
        stored_df = self.read_buckets()
        return (
            stored_df.filter(col(first_column).isin(keys))
            if len(keys) <= limits.MAX_LOOKUP_KEYS
            else stored_df
        )

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the table's buckets."""
        return df.repartition(self.n_buckets, *self.bucket_by)

    def ordered(self, df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        return df

    def _distribute(self, df: DataFrame) -> DataFrame:
        return self._by_bucket(_nullify_unchanged_values(df, self.bucket_by))

    def _by_bucket(self, df: DataFrame, *partition_columns: Column) -> DataFrame:
        """Rebalance rows by bucket and partition. Spark splits groups that are too large for one task to sort."""
        bucket_id = pmod(F.hash(*self.bucket_by), lit(self.n_buckets))
        return (
            df.withColumn("_file", xxhash64(bucket_id, *partition_columns))
            .hint("rebalance", "_file")
            .drop("_file")
        )

    def _save(self, df: DataFrame, output_dir: str, *partition_by: str) -> None:
        table_name = f"newsdrift_draft_{uuid.uuid4().hex}"
        writer = (
            self._writer(df)
            .partitionBy(*partition_by)
            .bucketBy(self.n_buckets, *self.bucket_by)
        )
        writer.sortBy(*self.bucket_by).saveAsTable(
            table_name, "parquet", path=files.qualify_path(self.spark, output_dir)
        )
        # The table is external, so dropping it keeps the data files.
        self.spark.sql(f"DROP TABLE {table_name}")

    def _name_for(self, staged_file: str, stem: str) -> str:
        bucket_match = _BUCKET_NUMBER_PATTERN.search(staged_file)
        return f"{stem}{bucket_match[0] if bucket_match else '_00000'}.parquet"


class MonthlyBucketedTable(MonthlyTable, BucketedTable):
    """A table with the same buckets in every monthly partition, for keys that do not determine a row's month.

    Time filters prune partitions, while a key lookup reads each bucket across all months in one task, with no shuffle.
    """

    def only_periods(self, buckets: DataFrame, periods: Sequence[str]) -> DataFrame:
        """Filter a bucketed scan to the given periods, preserving its bucketing and skipping all other files."""
        if not (self.exists and self.is_settled):
            return buckets.filter(to_month_partition(self.time).isin(periods))
        file_period = regexp_extract(
            "_metadata.file_path", f"/{PERIOD}=([^/]+)/[^/]+$", 1
        )
        return buckets.filter(file_period.isin(periods))

    def _distribute(self, df: DataFrame) -> DataFrame:
        return self._by_bucket(
            _nullify_unchanged_values(df, [*self.bucket_by, self.time]),
            to_month(self.time),
        )

    def _save(self, df: DataFrame, output_dir: str, *partition_by: str) -> None:
        BucketedTable._save(
            self,
            df.select("*", to_month_partition(self.time)),
            output_dir,
            *partition_by,
            PERIOD,
        )


def to_sql_literal(value: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"


def _nullify_unchanged_values(
    df: DataFrame, shuffle_columns: Sequence[str]
) -> DataFrame:
    """Null out all values but `shuffle_columns` in a merge's unchanged rows.

    These rows are only counted, so their other values need not be shuffled.
    """
    if CHANGE_TYPE_COLUMN not in df.columns:
        return df
    value_columns = df.drop(CHANGE_TYPE_COLUMN, *shuffle_columns).columns
    return df.withColumns(
        {
            name: when(col(CHANGE_TYPE_COLUMN) != UNCHANGED, col(name))
            for name in value_columns
        }
    )


def _read_layout(spark: SparkSession, location: str) -> dict | None:
    layout_path = f"{location.rstrip('/')}/{LAYOUT_FILE}"
    is_declared = not files.is_file(spark, location) and files.exists(
        spark, layout_path
    )
    return json.loads(files.read_text(spark, layout_path)) if is_declared else None


def _declare_layout(spark: SparkSession, location: str, layout: dict) -> None:
    existing_layout = _read_layout(spark, location)
    if existing_layout is None and not Table(spark, location).exists:
        files.create_text_file_atomically(
            spark, f"{location}/{LAYOUT_FILE}", json.dumps(layout)
        )
    elif existing_layout != layout:
        raise ValueError(
            f"{location} has another layout. Create a new store from it to change that."
        )
