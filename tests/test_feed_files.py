"""Tests for the feed file data source, feed dialects and the streaming folder watcher. All files are synthetic."""

import json
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from newsdrift.functions import feed_xml
from newsdrift.functions.feed_xml import decode_document
from newsdrift.sources import feed_source, files
from newsdrift.sources.feed_source import FeedFolderSource
from newsdrift.streaming.jobs import watch_folders
from newsdrift.streaming.watch import read_file_log
from tests.support import (
    parse_datetime,
    collect_as_map,
    make_rss,
    stopped_after_committing,
)

RSS1 = """<r:RDF xmlns:r="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns="http://purl.org/rss/1.0/"
    xmlns:d="http://purl.org/dc/elements/1.1/" xmlns:dc="urn:not-dublin-core"><channel><title>Wire</title></channel>
  <item><title xmlns="urn:pictures">Foreign</title><title>Own</title><link> ../story/1 </link>
    <dc:creator>Nobody</dc:creator><d:creator>Ana</d:creator><d:date>2024-01-02T03:04:05Z</d:date></item>
  <item><title>Known</title><link>/stored</link></item>
  <item><title>As written</title><link>HTTPS://Wire.example/a/../b?</link></item>
</r:RDF>"""
PREFIXED_ATOM = """<a:feed xmlns:a="http://www.w3.org/2005/Atom" xmlns:m="urn:pictures" xml:base="//other.example/x/">
  <a:entry xml:base="y/"><m:title>Foreign</m:title><a:title>Nested bases</a:title><a:link rel="self" href="no"/>
    <a:link xml:base="z/" href="2"/><a:author><m:name>Nobody</m:name><a:name>Ben</a:name></a:author></a:entry>
  <a:entry><a:title>Same story</a:title><a:link href="//wire.example/story/1"/></a:entry>
  <a:entry><a:title>No link</a:title><a:link href=""/></a:entry>
  <m:entry><a:title>No entry</a:title></m:entry>
</a:feed>"""


@pytest.fixture
def feeds(tmp_path) -> str:
    config_path = tmp_path / "sources.json"
    config_path.write_text(
        json.dumps({"rss": [{"name": "Wire", "url": "https://wire.example/feeds/all"}]})
    )
    return str(config_path)


def write_feed_files(folder: Path, contents_by_name: dict[str, str | bytes]) -> str:
    (folder / "feeds" / "1").mkdir(parents=True, exist_ok=True)
    for name, content in contents_by_name.items():
        (folder / "feeds" / "1" / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return f"{folder}/feeds"


def make_rss_with_links(title: str, *links: str) -> str:
    return make_rss(*(f"<link>{link}</link><title>{title}</title>" for link in links))


def encode_with_xml_declaration(encoding: str, body: str) -> bytes:
    return f'<?xml version="1.0" encoding="{encoding}"?>{body}'.encode(encoding)


def make_feed_source(folder: Path, **options) -> FeedFolderSource:
    folders = {f"file:{folder}/feeds/1": 1, f"file:{folder}/absent": 2}
    return FeedFolderSource({"folders": json.dumps(folders)} | options)


def read_file_names(reader, partitions) -> list[str]:
    return [
        name
        for partition in partitions
        for batch in reader.read(partition)
        for name in batch["file_name"].to_pylist()
    ]


@pytest.mark.parametrize(
    "encoding",
    ["UTF-8", "UTF-16", "UTF-16BE", "UTF-32LE", "windows-1252", "ISO-8859-15"],
)
def test_decodes_document_with_declared_encoding(encoding):
    assert decode_document(encode_with_xml_declaration(encoding, "<a>é€</a>")).endswith(
        "?><a>é€</a>"
    )


@pytest.mark.parametrize("claim", ["UTF-16", "no-such-encoding", "hex"])
def test_ignores_invalid_encoding_declaration(claim):
    assert decode_document(
        f'<?xml version="1.0" encoding="{claim}"?><a>é</a>'.encode()
    ).endswith("<a>é</a>")


def test_distributes_files_evenly_across_partitions(tmp_path):
    write_feed_files(tmp_path, {f"{index}.xml": "" for index in range(12)})
    reader = make_feed_source(tmp_path, tasks=4).reader(None)
    assert [
        len(read_file_names(reader, [partition])) for partition in reader.partitions()
    ] == [3, 3, 3, 3]


def test_retries_failed_read_and_raises_when_retries_are_exhausted(
    tmp_path, monkeypatch
):
    def flaky_read(location: str) -> bytes:
        if next(failures, False):
            raise OSError("the disk is away")
        return b"<rss/>"

    write_feed_files(tmp_path, {"a.xml": "<rss/>"})
    monkeypatch.setattr(files, "read_in_task", flaky_read)
    monkeypatch.setattr(feed_source, "RETRY_PAUSES", (0, 0))
    reader = make_feed_source(tmp_path).reader(None)
    failures = iter([True, True, False, True, True, True])
    assert read_file_names(reader, reader.partitions()) == ["a.xml"]
    with pytest.raises(OSError, match="the disk is away"):
        read_file_names(reader, reader.partitions())


def test_skips_file_deleted_after_listing(tmp_path, monkeypatch):
    monkeypatch.setattr(feed_source, "RETRY_PAUSES", ())
    write_feed_files(tmp_path, dict.fromkeys("ab", ""))
    reader = make_feed_source(tmp_path).reader(None)
    partitions = reader.partitions()
    (tmp_path / "feeds" / "1" / "a").unlink()
    assert read_file_names(reader, partitions) == ["b"]


def test_offsets_resolve_to_same_files_after_restart(tmp_path):
    def make_stream_reader(**options):
        return make_feed_source(
            tmp_path, ledger=f"file:{tmp_path}/ledger", files_per_batch=2, **options
        ).streamReader(None)

    write_feed_files(tmp_path, dict.fromkeys("abc", ""))
    assert (
        make_stream_reader(quiet_seconds=3600).latestOffset()
        == make_stream_reader().initialOffset()
    )
    offsets = [
        make_stream_reader().initialOffset(),
        make_stream_reader().latestOffset(),
    ]
    write_feed_files(tmp_path, {"d": ""})
    reader = make_stream_reader()
    offsets += [reader.latestOffset(), reader.latestOffset()]
    batches = [
        read_file_names(reader, reader.partitions(start, end))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert batches == [["a", "b"], ["c", "d"], []]


def test_watcher_keeps_store_and_log_consistent_with_late_files_and_interruptions(
    spark, feeds, tmp_path
):
    def run_watcher() -> dict:
        return watch_folders(
            spark,
            feeds,
            *(f"{tmp_path}/{name}" for name in ("feeds", "store", "log", "checkpoint")),
        )

    newer_file = "_2024-01-05T06:00:00_2.xml"
    older_file = "2024-01-04T06:00:00_1.xml"
    write_feed_files(
        tmp_path,
        {
            newer_file: make_rss_with_links("Second", "a", "b", "b"),
            "empty": "",
            "quiet.xml": make_rss(),
        },
    )
    with stopped_after_committing("articles"):
        run_watcher()
    write_feed_files(
        tmp_path,
        {older_file: make_rss_with_links("First", "a", "c").removesuffix("</rss>")},
    )
    with stopped_after_committing("log"):
        run_watcher()
    expected_counts = {
        "files": 1,
        "salvaged": 1,
        "unreadable": 0,
        "entries": 2,
        "inserted": 1,
        "updated": 1,
    }
    assert run_watcher() == expected_counts | {"batches": 1}

    titles = collect_as_map(
        spark.read.parquet(f"{tmp_path}/store/articles"), "url", "title"
    )
    assert titles == {"a": "First", "b": "Second", "c": "First"}
    assert {
        row[1]: row[2:] for row in read_file_log(spark, f"{tmp_path}/log").collect()
    } == {
        older_file: ("salvaged", 2, 2, 0, parse_datetime("2024-01-04 06:00")),
        newer_file: ("read", 3, 1, 2, parse_datetime("2024-01-05 06:00")),
        "empty": ("unreadable", 0, 0, 0, None),
        "quiet.xml": ("read", 0, 0, 0, None),
    }


def test_parser_peak_python_memory_is_bounded():
    bodies = pa.array(
        [
            make_rss(*[f"<title>Story {index}</title>"] * 20).encode()
            for index in range(2000)
        ]
    )
    feed_xml._parse_documents(bodies[:1])
    tracemalloc.start()
    try:
        entries = feed_xml._parse_documents(bodies)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert entries.flatten().field("title").to_pylist() == [
        f"Story {index // 20}" for index in range(40_000)
    ]
    assert peak_bytes < 3 * 2**20
