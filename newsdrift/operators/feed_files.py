"""Parse landed feed files into entries and a per-file parse outcome."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from newsdrift.functions.feed_dialects import parse_feed, resolve_link_column
from newsdrift.functions.feed_xml import parse_entries
from newsdrift.operators.feeds import entries_to_articles
from newsdrift.operators.merge import first_per_key
from newsdrift.operators.salvage import salvage_entries
from newsdrift.schemas import ARTICLE_KEY, FEED_DOCUMENTS
from newsdrift.scratch import materialize
from newsdrift.session import small_arrow_batches

READ = "read"
SALVAGED = "salvaged"
UNREADABLE = "unreadable"
FILE_KEY = ["feed_seq", "file_name"]


class FileContents(NamedTuple):
    """Parsed `entries`, each with its `file_name`, and all input `files` with their `outcome` and `n_entries`."""

    entries: DataFrame
    files: DataFrame

    def tally(self) -> dict[str, int]:
        """Count total files, salvaged files, unreadable files and entries."""
        outcome_counts = (
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in (SALVAGED, UNREADABLE)
        )
        n_entries = zeroifnull(F.sum("n_entries")).alias("entries")
        return (
            self.files.agg(count("*").alias("files"), *outcome_counts, n_entries)
            .first()
            .asDict()
        )

    def candidates(self, feeds: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Convert each entry to a candidate article, keeping its file key."""
        return entries_to_articles(
            self.entries, feeds, "document_id", [*FILE_KEY, *passthrough_cols]
        )


def read_files(documents: DataFrame, salvage: bool = True) -> FileContents:
    """Read and parse each RSS 2.0 or Atom file once. Every entry has a `salvaged` flag.

    If `salvage` is set, recover as many entries as possible from malformed files.
    """
    return _build_file_contents(
        documents.withColumn("entries", parse_entries(col("body"))),
        salvage,
        col("link"),
    )


def read_dialect_files(
    documents: DataFrame, feeds: DataFrame, salvage: bool = True
) -> FileContents:
    """Like `read_files`, but for any feed dialect. Every entry has a resolved link and, unless salvaged, a `dialect`."""
    feed_url = col("feed_url")
    with_url = documents.join(
        feeds.select("feed_seq", col("url").alias("feed_url")), "feed_seq"
    )
    parsed = with_url.withColumn("feed", parse_feed(col("body"), feed_url)).select(
        *with_url.columns, "feed.*"
    )
    return _build_file_contents(
        parsed, salvage, resolve_link_column(col("link"), feed_url)
    )


def polling_order(struct_col: str = "") -> Column:
    """Build the sort key for a URL's entries, breaking ties on time and id by file name.

    If `struct_col` is given, read the sort fields from that struct column.
    """
    return struct(
        *(
            col(f"{struct_col}.{name}" if struct_col else name)
            for name in ("arrival", "file_name")
        )
    )


def first_entry_per_url(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidates by URL, keeping the first in polling order."""
    return first_per_key(candidates, ARTICLE_KEY, polling_order())


def _build_file_contents(
    parsed: DataFrame, salvage: bool, salvaged_link: Column
) -> FileContents:
    """Build `FileContents` from parsed documents, where null `entries` marks a malformed feed.

    Only the bodies of malformed documents are retained, for salvaging.
    """
    is_malformed = col("entries").isNull()
    file_cols = parsed.drop("body", "entries").columns
    with small_arrow_batches(parsed.sparkSession):
        parsed = materialize(
            parsed.withColumn("body", when(is_malformed & lit(salvage), col("body")))
        )
    well_formed = parsed.select(
        *file_cols, posexplode("entries").alias("position", "entry")
    )
    well_formed = well_formed.select(
        *file_cols, (col("position") + 1).alias("entry_seq"), "entry.*"
    )
    recovered = salvage_entries(
        parsed.dropna(subset=["body"]),
        parsed.drop(*FEED_DOCUMENTS.names, "entries").columns,
    )
    with small_arrow_batches(parsed.sparkSession):
        recovered = materialize(
            recovered.withColumn("link", salvaged_link).drop("is_complete")
        )
    entries = well_formed.withColumn("salvaged", lit(False)).unionByName(
        recovered.withColumn("salvaged", lit(True))
    )

    files = parsed.select(*FILE_KEY, array_size("entries").alias("n_whole"))
    files = files.join(
        recovered.groupBy(*FILE_KEY).agg(count("*").alias("n_recovered")),
        FILE_KEY,
        "left",
    )
    outcome = (
        when(col("n_whole").isNotNull(), READ)
        .when(col("n_recovered") > 0, SALVAGED)
        .otherwise(UNREADABLE)
    )
    n_entries = coalesce("n_whole", "n_recovered", lit(0))
    return FileContents(
        entries,
        files.select(*FILE_KEY, outcome.alias("outcome"), n_entries.alias("n_entries")),
    )
