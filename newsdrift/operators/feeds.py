"""Transform raw feed documents and entries into candidate articles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from newsdrift.functions.feed_xml import parse_entries
from newsdrift.functions.text import truncate, null_to_empty
from newsdrift.functions.times import parse_feed_time
from newsdrift.operators.merge import first_per_key
from newsdrift.scratch import materialize

# Maximum stored field lengths, in code points. Longer values are truncated.
MAX_URL_LENGTH = 1024
MAX_TITLE_LENGTH = 1024
MAX_AUTHOR_LENGTH = 256


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate landed documents by `document_id`."""
    return documents.dropDuplicates(["document_id"])


def filter_configured_feeds(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Keep only the documents or entries that belong to a configured feed."""
    return df.join(feeds, "feed_seq", "left_semi")


def with_source(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Keep entries from configured feeds and add the feed name as `source`."""
    return entries.join(
        feeds.select("feed_seq", col("name").alias("source")), "feed_seq"
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse well-formed RSS and Atom documents into one row per entry. Other documents are dropped."""
    entries = documents.select(
        "*", posexplode(parse_entries(col("body"))).alias("position", "entry")
    )
    entry_seq = (col("position") + 1).alias("entry_seq")
    return entries.select("document_id", entry_seq, "feed_seq", "fetched_at", "entry.*")


def with_publication_time(entries: DataFrame) -> DataFrame:
    """Add `published_at`, the first valid timestamp among `published`, `updated` and `fetched_at`.

    `time_from` records which column was used.
    """
    parsed = entries.withColumn(
        "_published", parse_feed_time(col("published"))
    ).withColumn(
        "_updated", when(col("_published").isNull(), parse_feed_time(col("updated")))
    )
    time_from = (
        when(col("_published").isNotNull(), "published")
        .when(col("_updated").isNotNull(), "updated")
        .otherwise("fetched_at")
    )
    published_at = coalesce("_published", "_updated", "fetched_at")
    return parsed.select(
        *entries.columns,
        published_at.alias("published_at"),
        time_from.alias("time_from"),
    )


def entries_to_articles(
    entries: DataFrame,
    feeds: DataFrame,
    poll: str = "poll_id",
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Convert entries from configured feeds to candidate articles. `arrival` orders candidates with the same URL."""
    return with_publication_time(with_source(entries, feeds)).select(
        "source",
        truncate("link", MAX_URL_LENGTH).alias("url"),
        truncate("title", MAX_TITLE_LENGTH).alias("title"),
        "published_at",
        truncate("author", MAX_AUTHOR_LENGTH).alias("author"),
        null_to_empty("summary").alias("summary"),
        lit("").alias("text"),
        lit("").alias("tickers"),
        _arrival_order(poll),
        *passthrough_cols,
    )


def documents_to_articles(documents: DataFrame, feeds: DataFrame) -> DataFrame:
    """Parse documents from configured feeds into one candidate article per entry.

    Duplicate documents produce duplicate articles, which is cheaper than shuffling the bodies to deduplicate.
    """
    return entries_to_articles(
        parse_documents(filter_configured_feeds(documents, feeds)),
        feeds,
        poll="document_id",
    )


def merge_article_revisions(
    candidates: DataFrame, mutable_cols: Sequence[str]
) -> DataFrame:
    """Return one article per URL, taking `mutable_cols` from its last entry and the other columns from its first."""
    immutable_cols = candidates.drop("url", "arrival", *mutable_cols).columns
    first = min_by(struct(*immutable_cols), "arrival")
    last = max_by(struct(*mutable_cols), "arrival")
    return (
        candidates.groupBy("url")
        .agg(first.alias("first"), last.alias("last"))
        .select("url", "first.*", "last.*")
    )


def feed_health(
    documents: DataFrame, feeds: DataFrame, articles: DataFrame
) -> DataFrame:
    """Count unreadable documents and new, duplicate and incomplete entries for each configured feed."""
    entry_metadata = materialize(
        _explode_entry_metadata(
            filter_configured_feeds(deduplicate_documents(documents), feeds)
        )
    )
    is_entry = col("entry_seq").isNotNull()
    feed_stats = entry_metadata.groupBy("feed_seq").agg(
        count_if(~is_entry | (col("entry_seq") == 1)).alias("n_documents"),
        count_if(~col("readable")).alias("n_unreadable"),
        count_if(is_entry).alias("n_entries"),
        count_if(is_entry & (col("url") == "")).alias("n_without_link"),
        count_if(is_entry & col("undated")).alias("n_without_time"),
        F.max(when(col("readable"), col("fetched_at"))).alias("last_readable_at"),
    )
    insert_counts = (
        first_per_key(
            entry_metadata.filter(is_entry).select(
                "url", _arrival_order("document_id")
            ),
            ["url"],
            "arrival",
        )
        .join(articles, "url", "left_anti")
        .groupBy("arrival.feed_seq")
        .agg(count("*").alias("n_inserted"))
    )
    count_cols = [
        "n_documents",
        "n_unreadable",
        "n_entries",
        "n_without_link",
        "n_without_time",
        "n_inserted",
    ]
    n_ignored = col("n_entries") - col("n_inserted")
    return (
        feeds.join(feed_stats, "feed_seq", "left")
        .join(insert_counts, "feed_seq", "left")
        .fillna(0, count_cols)
        .select(
            "feed_seq",
            "name",
            *count_cols,
            n_ignored.alias("n_ignored"),
            "last_readable_at",
        )
    )


def _explode_entry_metadata(documents: DataFrame) -> DataFrame:
    """Return one metadata row per entry, plus a row with a null `entry_seq` for each document without entries."""
    entries = (
        documents.withColumn("entries", parse_entries(col("body")))
        .withColumn("readable", col("entries").isNotNull())
        .select("*", posexplode_outer("entries").alias("position", "entry"))
        .select(
            "document_id", "feed_seq", "fetched_at", "readable", "position", "entry.*"
        )
    )
    return with_publication_time(entries).select(
        "document_id",
        "feed_seq",
        "fetched_at",
        "readable",
        (col("position") + 1).alias("entry_seq"),
        truncate("link", MAX_URL_LENGTH).alias("url"),
        (col("time_from") == "fetched_at").alias("undated"),
    )


def _arrival_order(poll: str) -> Column:
    """Build the arrival sort key: polling run, then configured feed order, then entry position."""
    return struct(
        "fetched_at", "feed_seq", col(poll).alias("poll_id"), "entry_seq"
    ).alias("arrival")
