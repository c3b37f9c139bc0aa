"""A batch and streaming Spark data source for the files in a set of folders.

Spark's built-in file sources skip names that start with `_` or `.`, fail on names with a colon, and do not list
empty files. This source returns one row, with the decoded text, for every file directly inside the folders.

The streaming offset is the number of *listings* in the metadata log (`ledger`). Each listing records the new files
found by one scan, so every file is processed exactly once regardless of name or age, and a replayed batch reads the
same files. Like Spark's file stream source, it tracks seen files by name and does not detect overwrites.
"""

import json
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsdrift.functions.feed_xml import decode_document
from newsdrift.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from newsdrift.sources import files

FEED_FILES = build_schema(
    feed_seq=LONG, file_name=STRING, modified_at=TIMESTAMP_NTZ, body=STRING
)

# Backoff delays, in seconds, between read attempts. If the last attempt fails, the task fails and Spark retries it.
RETRY_PAUSES = (0.1, 1.0)

_PARTITION_BYTES = 128 * 2**20
_BATCH_BYTES = 8 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 64 * 2**10


class LandedFile(NamedTuple):
    """Metadata for a file in a landing folder, with its modification time in microseconds."""

    folder: str
    name: str
    feed_seq: int
    n_bytes: int
    modified: int


@dataclass
class _FilePartition(InputPartition):
    value: list[LandedFile]


class FeedFolderSource(DataSource):
    """Data source for the `feed_folders` format.

    Options: `folders`, a JSON object mapping fully qualified paths to their `feed_seq`; `tasks`, the target
    parallelism even for small inputs; `encoding`, to override the files' encoding. Streaming also takes `ledger`, the
    fully qualified path of a dedicated metadata log folder; `files_per_batch`; and `quiet_seconds`, how long a file
    must be unmodified before it is read.
    """

    @classmethod
    def name(cls) -> str:
        return "feed_folders"

    def schema(self) -> StructType:
        return FEED_FILES

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self.options)


class _FolderReader:
    def __init__(self, options: Mapping[str, str]):
        self._folders = json.loads(options["folders"])
        self._encoding = options.get("encoding")
        self._n_tasks = int(options.get("tasks", 1))

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        for batch in _batch_files_by_size(partition.value, _BATCH_BYTES):
            contents = ((file, _read_file_if_exists(file)) for file in batch)
            rows = [
                (
                    file.feed_seq,
                    file.name,
                    file.modified,
                    decode_document(content, self._encoding),
                )
                for file, content in contents
                if content is not None
            ]
            if rows:
                yield pa.record_batch(
                    list(zip(*rows)), schema=to_arrow_schema(FEED_FILES)
                )

    def _list(self) -> Iterator[LandedFile]:
        for folder, feed_seq in self._folders.items():
            filesystem, path = files.resolve_arrow_path(folder)
            for info in filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            ):
                if info.is_file:
                    yield LandedFile(
                        folder,
                        info.base_name,
                        feed_seq,
                        info.size,
                        info.mtime_ns // 1000,
                    )

    def _deal(self, input_files: Sequence[LandedFile]) -> list[_FilePartition]:
        bytes_per_task = (
            sum(file.n_bytes + _FILE_OPEN_COST_BYTES for file in input_files)
            / self._n_tasks
        )
        return [
            _FilePartition(batch)
            for batch in _batch_files_by_size(
                input_files, min(bytes_per_task, _PARTITION_BYTES)
            )
        ] or [_FilePartition([])]


class _BatchReader(_FolderReader, DataSourceReader):
    def partitions(self) -> list[_FilePartition]:
        return self._deal(sorted(self._list()))


class _StreamReader(_FolderReader, DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self._ledger = options["ledger"]
        self._quiet_seconds = float(options.get("quiet_seconds", 0))
        self._files_per_batch = int(options.get("files_per_batch", 100_000))
        self._seen, self._n_listings = set(), 0

    def initialOffset(self) -> dict:
        return {"listings": 0}

    def latestOffset(self) -> dict:
        filesystem, ledger = files.resolve_arrow_path(self._ledger)
        while filesystem.get_file_info(_listing_path(ledger, self._n_listings)).is_file:
            self._take_note(self._listing(self._n_listings))

        mtime_cutoff = (
            (time.time() - self._quiet_seconds) * 10**6
            if self._quiet_seconds
            else float("inf")
        )
        new_files = [
            file
            for file in self._list()
            if (file.folder, file.name) not in self._seen
            and file.modified <= mtime_cutoff
        ]
        if new_files := sorted(new_files, key=lambda file: (file.modified, file))[
            : self._files_per_batch
        ]:
            temp_path = f"{ledger}/{uuid.uuid4().hex}.draft"
            filesystem.create_dir(ledger)
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(json.dumps(new_files).encode())
            filesystem.move(temp_path, _listing_path(ledger, self._n_listings))
            self._take_note(new_files)
        return {"listings": self._n_listings}

    def partitions(self, start: dict, end: dict) -> list[_FilePartition]:
        listing_numbers = range(start["listings"], end["listings"])
        return self._deal(
            [file for number in listing_numbers for file in self._listing(number)]
        )

    def _listing(self, number: int) -> list[LandedFile]:
        return [
            LandedFile(*fields)
            for fields in json.loads(
                _read_file_bytes(_listing_path(self._ledger, number))
            )
        ]

    def _take_note(self, listed_files: list[LandedFile]) -> None:
        self._seen.update((file.folder, file.name) for file in listed_files)
        self._n_listings += 1


def _listing_path(ledger: str, number: int) -> str:
    return f"{ledger}/{number:010d}.json"


def _batch_files_by_size(
    input_files: Sequence[LandedFile], limit: float
) -> Iterator[list[LandedFile]]:
    """Group files into batches, closing each once it reaches `limit` bytes, including the file open cost."""
    batch, n_bytes = [], 0
    for file in input_files:
        batch.append(file)
        n_bytes += file.n_bytes + _FILE_OPEN_COST_BYTES
        if n_bytes >= limit:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _read_file_if_exists(file: LandedFile) -> bytes | None:
    """Read a file, or return None if it was deleted after listing. A missing folder indicates an outage and raises."""
    try:
        return _read_file_bytes(f"{file.folder}/{file.name}")
    except FileNotFoundError:
        filesystem, folder = files.resolve_arrow_path(file.folder)
        if filesystem.get_file_info(folder).type != fs.FileType.Directory:
            raise
        return None


def _read_file_bytes(location: str) -> bytes:
    for delay in RETRY_PAUSES:
        try:
            return files.read_in_task(location)
        except OSError:
            time.sleep(delay)
    return files.read_in_task(location)
