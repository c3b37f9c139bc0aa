"""A directory of plain Parquet files with crash-safe writes.

Inserts append files, and updates rewrite only the files that contain the affected rows. New files are staged in
`LOCATION.work` and swapped in once complete. The `_SUCCESS` marker is removed first and restored last, so whenever it
is present, any Parquet reader sees exactly the current rows. If a swap is interrupted, this library still reads the
correct rows without moving any files, and the next write completes the swap. Replaced files are retained in
`LOCATION.work/superseded` for the table's owner to clean up. Only one job may write to a table at a time.
"""

import hashlib
import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    lit,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from newsdrift.limits import (
    MAX_BROADCAST_KEYS,
    MAX_BROADCAST_REVISIONS,
    SMALL_TABLE_BYTES,
)
from newsdrift.schemas import (
    CHANGE_TYPE_COLUMN,
    CHANGES,
    DELETED,
    INSERTED,
    UNCHANGED,
    UPDATED,
)
from newsdrift.sources import files

logger = logging.getLogger(__name__)

LAYOUT_FILE = "_layout.json"
_SUCCESS_MARKER = "_SUCCESS"


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .filter(lit(False))
    )


class Table:
    """A table backed by the Parquet files at `location`. A single file is treated as a read-only table.

    `schema` declares the columns and is inferred from the files if omitted. `key` is the merge key for updates and
    deletes. `notes` holds metadata that jobs committed with their writes, such as progress checkpoints. `writes`
    counts the committed writes, and `file_names` lists the data files from oldest write to newest.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.key = list(key)
        self._declared_schema, self._work = schema, f"{self.location}.work"
        self._ready = f"{self._work}/ready"
        self._open()

    @property
    def exists(self) -> bool:
        """Whether the table has been fully written."""
        return bool(self.file_names)

    @property
    def is_settled(self) -> bool:
        """Whether no file swap is pending, so that external tools can also read the directory."""
        return self._swap is None

    @property
    def schema(self) -> StructType:
        """The schema of the DataFrame returned by `read`."""
        return (
            self._declared_schema
            or self.spark.read.parquet(self._paths[self.require().file_names[0]]).schema
        )

    @property
    def fingerprint(self) -> str:
        """A digest that changes whenever the table's files change."""
        return self._fingerprints(self.file_names)[-1]

    @property
    def is_large(self) -> bool:
        """Whether the table is large enough to justify extra work to avoid shuffling it."""
        return self.exists and self.size_of(self.file_names) > SMALL_TABLE_BYTES

    def size_of(self, file_names: Sequence[str]) -> int:
        """Return the total size of the given files in bytes."""
        return sum(self._listing[name].n_bytes for name in file_names)

    def require(self) -> "Table":
        """Return this table, or raise FileNotFoundError if it was never fully written."""
        if not self.exists:
            raise FileNotFoundError(f"No completely written table at {self.location}")
        return self

    def read(self) -> DataFrame:
        """Read the current rows with a plain scan. The DataFrame is valid until the next update or overwrite."""
        if self.exists and self.is_settled:
            reader = (
                self.spark.read.schema(self._declared_schema)
                if self._declared_schema
                else self.spark.read
            )
            return reader.parquet(self.location)
        return self.read_files(self.file_names)

    def read_partitioned(self) -> DataFrame:
        """Read the current rows along with any partition columns, so that filters can prune partitions."""
        return self.read()

    def read_files(
        self, file_names: Sequence[str], undeclared: bool = False
    ) -> DataFrame:
        """Read the given files. With `undeclared`, merge their schemas to include every column they contain."""
        paths = [self._paths[name] for name in file_names]
        if undeclared:
            return self.spark.read.parquet(
                *paths, mergeSchema=True, recursiveFileLookup=True
            )
        return self._scan(paths)

    def written_after(self, write_number: int) -> DataFrame:
        """Read the files newer than `write_number`, a superset of the rows inserted or updated since that write."""
        return self.read_files(
            [
                name
                for name in self.file_names
                if not 0 < parse_write_number(name) <= write_number
            ]
        )

    def appended_since(self, fingerprint: str | None) -> DataFrame | None:
        """Return the rows appended since the table had `fingerprint`, or None if the changes were not append-only."""
        history = self._fingerprints(self.file_names)
        return (
            self.read_files(self.file_names[history.index(fingerprint) :])
            if fingerprint in history
            else None
        )

    def ordered(self, df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Sort `df` for writing, unless the table's layout defines its own sort order."""
        return df.orderBy(*sort_columns)

    def replace(
        self,
        df: DataFrame,
        *,
        unless_empty: bool = False,
        notes: dict | None = None,
        check: Callable[[DataFrame], None] | None = None,
        within: Sequence[str] | None = None,
    ) -> int:
        """Overwrite the table, or only the files listed in `within`, with `df` and return the number of rows written.

        `check` validates the staged rows and may raise to abort the write.
        """
        staging_dir = self._new_draft()
        df = df.select(*(self._declared_schema or df.schema).names)
        n_rows = self._draft_inserts(df, staging_dir)
        if check:
            check(
                self.spark.read.schema(df.schema).parquet(
                    staging_dir, recursiveFileLookup=True
                )
            )
        if n_rows or not unless_empty:
            self._publish(
                staging_dir,
                df.schema,
                self.file_names if within is None else within,
                notes or {},
            )
        self.settle()
        return n_rows

    def append(self, df: DataFrame, notes: dict | None = None) -> int:
        """Append `df` and return its row count. Its keys must not already exist in the table."""
        staging_dir = self._new_draft()
        df = df.select(*self.schema.names)
        n_rows = self._draft_inserts(df, staging_dir)
        if n_rows or notes or not self.exists:
            self._publish(
                staging_dir if n_rows else self._new_draft(),
                df.schema,
                [],
                self.notes | (notes or {}),
            )
        self.settle()
        return n_rows

    def update(self, df: DataFrame) -> int:
        """Replace stored rows with the rows of `df` that have the same keys, and return the row count of `df`."""
        return self.merge(df.withColumn(CHANGE_TYPE_COLUMN, lit(UPDATED)))[UPDATED]

    def merge(
        self,
        changes_df: DataFrame,
        notes: dict | None = None,
        within: Sequence[str] | None = None,
    ) -> dict[str, int]:
        """Apply rows whose `_change` column is one of `CHANGES`, and return the row count per change type.

        If the files containing the existing rows are known, pass them as `within` to avoid scanning the others.
        """
        staging_dir = self._new_draft()
        observation = Observation()
        schema = self.schema
        metrics = (
            count_if(col(CHANGE_TYPE_COLUMN) == change).alias(change)
            for change in CHANGES
        )
        observed_df = self._distribute(
            changes_df.select(*schema.names, CHANGE_TYPE_COLUMN)
        ).observe(observation, *metrics)
        self._save(
            observed_df.filter(col(CHANGE_TYPE_COLUMN) != UNCHANGED),
            staging_dir,
            CHANGE_TYPE_COLUMN,
        )
        counts, replaced_files = observation.get, []

        if change_dirs := [
            f"{staging_dir}/{CHANGE_TYPE_COLUMN}={change}"
            for change in (UPDATED, DELETED)
            if counts[change]
        ]:
            keys_df = self._scan(change_dirs).select(*self.key)
            candidate_files = (
                self._files_that_may_hold(keys_df) if within is None else within
            )
            if counts[UPDATED] + counts[DELETED] <= MAX_BROADCAST_REVISIONS:
                replaced_files = self._copy_other_rows(
                    candidate_files, broadcast(keys_df), staging_dir
                )
            elif candidate_files:
                replaced_files = self._copy_unmarked_rows(
                    candidate_files, keys_df, staging_dir
                )
        if (
            counts[INSERTED]
            or counts[UPDATED]
            or replaced_files
            or notes
            or not self.exists
        ):
            self._publish(
                staging_dir, schema, replaced_files, self.notes | (notes or {})
            )
        self.settle()
        return counts

    def settle(self) -> None:
        """Complete the pending file swap, if any. Only the table's writer may call this."""
        if self.is_settled:
            return
        moves = [
            (f"{self.location}/{name}", f"{self._ready}/before/{name}")
            for name in self._swap["leaving"]
        ]
        moves += [
            (f"{self._ready}/{src}", f"{self.location}/{dst}")
            for src, dst in self._swap["entering"].items()
        ]
        # The first move removes the success marker and the last restores it. The rest can run in any order.
        for move_batch in (moves[:1], moves[1:-1], moves[-1:]):
            files.move_all(self.spark, move_batch)
        files.move(
            self.spark, self._ready, f"{self._work}/superseded/{self._swap['name']}"
        )
        self._open()

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and abandoned staged files, which are safe to delete when no job runs."""
        return [
            f"{self._work}/{name}"
            for name in files.list_folder(self.spark, self._work)
            if name != "ready"
        ]

    def _distribute(self, df: DataFrame) -> DataFrame:
        """Distribute rows across the `_save` tasks. Count them after this step, as Spark drops an empty shuffle."""
        return df

    def _save(self, df: DataFrame, output_dir: str, *partition_by: str) -> None:
        self._writer(df).partitionBy(*partition_by).parquet(output_dir)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer using the session's codec, or else zstd, as tables are mostly text and often rewritten."""
        return df.write.option(
            "compression",
            self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd"),
        )

    def _name_for(self, staged_file: str, stem: str) -> str:
        """Return the final name for a file staged by `_save`, or for the placeholder file of an empty table."""
        return f"{stem}.parquet"

    def _files_that_may_hold(self, keys_df: DataFrame) -> list[str]:
        return self.file_names

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_dataframe(self.spark, self.schema)
        )

    def _fingerprints(self, file_names: Sequence[str]) -> list[str]:
        """Return a cumulative digest for each prefix of `file_names`, starting with the empty prefix."""

        def chain_digest(digest: str, name: str) -> str:
            return hashlib.sha256(
                repr((digest, name, *self._listing[name][1:])).encode()
            ).hexdigest()

        return list(accumulate(file_names, chain_digest, initial="empty"))

    def _draft_inserts(self, df: DataFrame, staging_dir: str) -> int:
        observation = Observation()
        self._save(
            self._distribute(df).observe(observation, count("*").alias("n")),
            f"{staging_dir}/{CHANGE_TYPE_COLUMN}={INSERTED}",
        )
        return observation.get["n"]

    def _copy_other_rows(
        self, file_names: Sequence[str], keys_df: DataFrame, staging_dir: str
    ) -> Sequence[str]:
        """Stage the unmatched rows of the files containing any of the keys, and return those file names.

        All columns are preserved, including undeclared ones.
        """
        if len(file_names) > 1:
            matched_files = self._locate(file_names, keys_df).select("_file").distinct()
            matched_files = {unquote(name) for (name,) in matched_files.collect()}
            file_names = [
                name for name in file_names if posixpath.basename(name) in matched_files
            ]
        if file_names:
            df = self.read_files(file_names, undeclared=True)
            unmatched_df = df.join(keys_df, self.key, "left_anti").select(*df.columns)
            self._save(
                self._distribute(unmatched_df),
                f"{staging_dir}/{CHANGE_TYPE_COLUMN}={UNCHANGED}",
            )
        return file_names

    def _copy_unmarked_rows(
        self, file_names: Sequence[str], keys_df: DataFrame, staging_dir: str
    ) -> Sequence[str]:
        """Like `_copy_other_rows`, but for large key sets. A key-only join builds a deletion bitmap for each file.

        Only the bitmaps are broadcast, at one bit per row in 64-bit words. If they are still too large, a sort-merge
        join is used instead.
        """
        file_id = xxhash64("_metadata.file_path")
        row_index = col("_metadata.row_index")
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (row_index % 64).cast("int")
        )
        position_columns = (
            file_id.alias("_file_id"),
            shiftright(row_index, 6).alias("_word"),
            bit_mask.alias("_bit"),
        )
        matched_df = self._locate(file_names, keys_df.hint("merge"), *position_columns)
        word_key = ["_file_id", "_word"]
        bitmap_df = matched_df.groupBy("_file", *word_key).agg(
            bit_or("_bit").alias("_marks")
        )
        bitmap_df.write.parquet(f"{staging_dir}/marks")
        bitmap_df = self.spark.read.schema(bitmap_df.schema).parquet(
            f"{staging_dir}/marks"
        )

        n_words = {
            unquote(name): n for name, n in bitmap_df.groupBy("_file").count().collect()
        }
        file_names = [
            name for name in file_names if posixpath.basename(name) in n_words
        ]
        if file_names:
            df, bitmap_df = self.read_files(
                file_names, undeclared=True
            ), bitmap_df.drop("_file")
            bitmap_df = (
                broadcast(bitmap_df)
                if sum(n_words.values()) <= MAX_BROADCAST_KEYS
                else bitmap_df.hint("merge")
            )
            joined_df = df.select("*", *position_columns).join(
                bitmap_df, word_key, "left"
            )
            unmatched_df = joined_df.filter(
                zeroifnull("_marks").bitwiseAND(col("_bit")) == 0
            ).select(*df.columns)
            self._save(
                self._distribute(unmatched_df),
                f"{staging_dir}/{CHANGE_TYPE_COLUMN}={UNCHANGED}",
            )
        return file_names

    def _locate(
        self, file_names: Sequence[str], keys_df: DataFrame, *extra_columns: Column
    ) -> DataFrame:
        """Return the key, source `_file` and `extra_columns` of each row in the given files that matches `keys_df`."""
        stored_df = (
            self.read()
            if file_names == self.file_names
            else self.read_files(file_names)
        )
        locations_df = stored_df.select(
            *self.key, col("_metadata.file_name").alias("_file"), *extra_columns
        )
        return locations_df.join(keys_df, self.key, "left_semi")

    def _new_draft(self) -> str:
        if files.is_file(self.spark, self.location):
            raise NotADirectoryError(
                f"{self.location} is a single file; only a folder can be written as a table"
            )
        return f"{self._work}/drafts/{uuid.uuid4().hex}"

    def _publish(
        self,
        staging_dir: str,
        schema: StructType,
        replaced_files: Sequence[str],
        notes: dict,
    ) -> None:
        """Write the swap manifest to the staging directory, then commit the write by renaming that directory."""
        self.settle()
        if len(replaced_files) == len(self.file_names) and not self._drafted(
            staging_dir
        ):
            create_empty_dataframe(self.spark, schema).write.parquet(
                f"{staging_dir}/{CHANGE_TYPE_COLUMN}=none"
            )
        write_number = f"{self.writes + 1:08d}"
        added_files = {
            name: self._name_for(
                name, f"{write_number}-{index:06d}-{staging_dir[-12:]}"
            )
            for index, name in enumerate(self._drafted(staging_dir), 1)
        }
        logger.info(
            "%s: %d files written, %d superseded",
            self.location,
            len(added_files),
            len(replaced_files),
        )
        added_files |= {
            "notes.json": f"_notes-{write_number}.json",
            "marker": _SUCCESS_MARKER,
        }

        # Also remove any partial output that another writer left in the directory.
        stale_files = [
            name
            for name in self._listing
            if name.startswith((_SUCCESS_MARKER, "_notes-")) or not self.exists
        ]
        removed_files = sorted(
            {*stale_files, *replaced_files} - {LAYOUT_FILE},
            key=lambda name: (name != _SUCCESS_MARKER, name),
        )
        manifest = {
            "name": f"{write_number}-{staging_dir[-12:]}",
            "leaving": removed_files,
            "entering": added_files,
        }
        for name, text in {
            "notes.json": json.dumps(notes),
            "marker": "",
            "swap.json": json.dumps(manifest),
        }.items():
            files.write_text(self.spark, f"{staging_dir}/{name}", text)
        files.move(self.spark, staging_dir, self._ready)
        self._swap = manifest

    def _drafted(self, staging_dir: str) -> list[str]:
        part_files = [
            name
            for name in files.tree(self.spark, staging_dir)
            if posixpath.basename(name).startswith("part-")
        ]
        return [
            name
            for name in part_files
            if not name.startswith(f"{CHANGE_TYPE_COLUMN}={DELETED}/")
        ]

    def _open(self) -> None:
        """Load the file listing, treating a pending swap as applied regardless of where its files currently are."""
        self._listing, self._swap = files.tree(self.spark, self.location), None
        is_file = files.is_file(self.spark, self.location)
        self._paths = {
            name: self.location if is_file else f"{self.location}/{name}"
            for name in self._listing
        }
        if files.exists(self.spark, self._ready):
            self._swap = json.loads(
                files.read_text(self.spark, f"{self._ready}/swap.json")
            )
            pending_files = files.tree(self.spark, self._ready)
            for name in self._swap["leaving"]:
                self._listing.pop(name, None)
            for source, name in self._swap["entering"].items():
                if source in pending_files:
                    self._listing[name], self._paths[name] = (
                        pending_files[source],
                        f"{self._ready}/{source}",
                    )

        data_files = [
            name for name in self._listing if posixpath.basename(name)[0] not in "_."
        ]
        self.file_names = (
            [] if "_temporary" in self._listing else sorted(data_files, key=file_order)
        )
        notes_file = max(
            (name for name in self._listing if name.startswith("_notes-")), default=None
        )
        self.writes = (
            int(notes_file.removeprefix("_notes-").removesuffix(".json"))
            if notes_file
            else 0
        )
        self.notes = (
            json.loads(files.read_text(self.spark, self._paths[notes_file]))
            if notes_file
            else {}
        )


def parse_write_number(file_name: str) -> int:
    """Return the number of the write that created a data file, or 0 if an external tool created it."""
    basename = posixpath.basename(file_name)
    return int(basename[:8]) if basename[:8].isdigit() and basename[8:9] == "-" else 0


def file_order(file_name: str) -> tuple[int, str]:
    """Return a sort key that orders a table's files from oldest write to newest."""
    return parse_write_number(file_name), file_name
