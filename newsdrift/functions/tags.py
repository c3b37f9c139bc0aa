"""Column expressions for an article's comma-separated ticker list."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    lit,
    regexp_extract_all,
    sort_array,
)

from newsdrift.functions.text import SPACE, null_to_empty

TRIMMED_TAG = f"[^,{SPACE}](?:[^,]*[^,{SPACE}])?"


def split_tags(tickers: Column | str) -> Column:
    """Split into trimmed, non-empty tags, preserving order, case and duplicates. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(tickers), lit(TRIMMED_TAG), 0)


def join_tags(tags: Column | str) -> Column:
    """Join tags into the canonical comma-separated list: deduplicated and sorted by code point."""
    return array_join(sort_array(array_distinct(tags)), ",")


def is_tagged() -> Column:
    """Return whether `tickers` is non-null and non-empty. Whitespace-only values count as tagged."""
    return col("tickers").isNotNull() & (col("tickers") != "")


def is_tagged_and_dated() -> Column:
    """Return whether an article has the tags and publication time required by the datasets."""
    return is_tagged() & col("published_at").isNotNull()
