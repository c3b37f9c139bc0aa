"""File utilities for any file system accessible from the Spark session."""

import re
import uuid
from collections.abc import Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import SparkSession

from newsdrift.session import run_concurrently

_MOVES_PER_THREAD = 32


class FileStatus(NamedTuple):
    """Metadata for a file or folder, with its modification time in milliseconds."""

    name: str
    n_bytes: int
    modified: int


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a regular file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.isFile(path)


def list_folder(spark: SparkSession, location: str) -> dict[str, FileStatus]:
    """List a folder's entries, sorted by name. Returns a single entry for a file and none for a missing path."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    statuses = filesystem.listStatus(path) if filesystem.exists(path) else []
    entries = sorted(
        FileStatus(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in statuses
    )
    return {entry.name: entry for entry in entries}


def tree(spark: SparkSession, location: str) -> dict[str, FileStatus]:
    """Like `list_folder`, but recursively replace partition folders such as `period=2025-10` with their contents."""
    entries = {}
    for name, entry in list_folder(spark, location).items():
        if (
            "=" in name
            and not is_file(spark, location)
            and not is_file(spark, f"{location}/{name}")
        ):
            entries |= {
                f"{name}/{child_path}": child
                for child_path, child in tree(spark, f"{location}/{name}").items()
            }
        else:
            entries[name] = entry
    return entries


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its scheme and absolute path."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob pattern."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return [match.getPath().getName() for match in filesystem.globStatus(path) or []]


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path, in sort order, that matches a glob pattern, or None if nothing matches."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    matches = filesystem.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if the path already exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically. Raises FileExistsError if the path already exists."""
    temp_path = f"{location}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    move(spark, temp_path, location)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Raises FileExistsError if the target already exists."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if not filesystem.exists(target_path.getParent()):
        filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise FileExistsError(target)


def move_all(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Apply independent moves, skipping those whose target exists. Large sets run in concurrent batches."""

    def move_batch(batch: Sequence[tuple[str, str]]) -> None:
        for source, target in batch:
            if not exists(spark, target):
                move(spark, source, target)

    if len(moves) <= _MOVES_PER_THREAD:
        move_batch(moves)
    else:
        run_concurrently(
            spark,
            *(
                partial(move_batch, batch)
                for batch in batched(moves, _MOVES_PER_THREAD)
            ),
        )


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location from `qualify_path` to an Arrow file system and path, since tasks have no Spark session."""
    scheme, host, path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(.*)", location
    ).groups()
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}/"
    )
    return filesystem, base_path.rstrip("/") + path


def read_in_task(location: str) -> bytes:
    """Read the raw bytes of the file at a fully qualified location (see `qualify_path`)."""
    filesystem, path = resolve_arrow_path(location)
    with filesystem.open_input_file(path) as file:
        return file.read()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
