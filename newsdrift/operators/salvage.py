"""Recover entries from malformed feed documents that fail XML parsing.

Entries and their fields are extracted by matching tags with regexes, so an unescaped ampersand, an HTML entity,
an unclosed inner tag or a truncated document only affects the field where it occurs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from newsdrift.functions.feed_xml import parse_entries
from newsdrift.functions.text import decode_references, strip_markup, trim
from newsdrift.schemas import ENTRY

_ATTRIBUTES = r"(?:\s[^<>]*)?(?<!/)"
_CDATA = r"<!\[CDATA\[.*?(?:\]\]>|\z)"

# An entry ends at its closing tag or, if that is missing, at the next entry or the end of the document.
_ENTRY = (
    rf"(?s)<(item|entry){_ATTRIBUTES}>(?:[^<]++|{_CDATA}|<(?!/?\1[\s>]))*+(?:</\1\s*>)?"
)
_ENTRY_END = r"</(?:item|entry)\s*>\z"
_ATOM_LINK = r"""<link(?![^<>]*\srel\s*=\s*["'](?!alternate["']))[^<>]*?\shref\s*=\s*(["'])(.*?)\1"""

# These elements describe an entry's source feed or an image, and have their own title and link.
_NESTED_METADATA = rf"(?s)<(source|image){_ATTRIBUTES}>.*?</\1\s*>"


def salvage_entries(documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Extract entries from documents that `parse_documents` rejects, stripping markup from titles and summaries.

    `is_complete` is false if an entry has no closing tag. Only complete fields are kept, so a truncated link
    is never mistaken for a URL. Entries with no link, title or summary are dropped. The `carried` columns are
    passed through from each document to its entries.
    """
    malformed = documents.filter(parse_entries(col("body")).isNull())
    fragments = malformed.select(
        "document_id",
        "feed_seq",
        "fetched_at",
        *carried,
        posexplode(regexp_extract_all("body", lit(_ENTRY), 0)).alias(
            "position", "entry"
        ),
    ).withColumn("entry", regexp_replace("entry", _NESTED_METADATA, ""))

    link = coalesce(
        _extract_element("link"), _null_if_empty(regexp_extract("entry", _ATOM_LINK, 2))
    )
    author = coalesce(
        _extract_element("name", within=_extract_element("author")),
        _extract_element("author"),
        _extract_element("dc:creator"),
    )
    summary = coalesce(
        _extract_element("description"),
        _extract_element("summary"),
        _extract_element("content(?::encoded)?"),
    )
    raw_entries = fragments.select(
        "document_id",
        (col("position") + 1).alias("entry_seq"),
        "feed_seq",
        "fetched_at",
        link.alias("link"),
        _extract_element("title").alias("title"),
        _extract_element("pubDate|published").alias("published"),
        _extract_element("dc:date|updated").alias("updated"),
        author.alias("author"),
        summary.alias("summary"),
        col("entry").rlike(_ENTRY_END).alias("is_complete"),
        *carried,
    ).dropna(how="all", subset=["link", "title", "summary"])

    cleaners = dict.fromkeys(ENTRY.names, trim) | {
        "title": strip_markup,
        "summary": strip_markup,
    }
    return raw_entries.withColumns(
        {
            name: _null_if_empty(clean(decode_references(name)))
            for name, clean in cleaners.items()
        }
    )


def _extract_element(tag_pattern: str, within: Column | str = "entry") -> Column:
    """Return the raw content of the first complete element matching `tag_pattern`, or null if missing or empty."""
    return _null_if_empty(
        regexp_extract(within, rf"(?s)<({tag_pattern}){_ATTRIBUTES}>(.*?)</\1\s*>", 2)
    )


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))
