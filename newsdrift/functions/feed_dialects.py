"""Namespace-aware parsing of the common RSS and Atom dialects, with link resolution.

Elements are matched by namespace rather than by prefix, so elements from a foreign namespace are never mistaken
for an entry's own fields. Relative links are resolved against the `xml:base` in scope, and then against the
feed URL.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urljoin
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from newsdrift.functions.feed_xml import direct_text, parse_tree, to_arrow
from newsdrift.schemas import ENTRY, STRING, build_schema

RSS1, RSS2, ATOM = "rss1", "rss2", "atom"

# Maps standard namespace URIs to the aliases used in this module.
NAMESPACES = {
    "": "",
    "http://backend.userland.com/rss2": "",
    "http://my.netscape.com/rdf/simple/0.9/": "rss",
    "http://purl.org/rss/1.0/": "rss",
    "http://purl.org/rss/1.0/modules/content/": "content",
    "http://purl.org/dc/elements/1.1/": "dc",
    "http://purl.org/dc/terms/": "dc",
    "http://purl.org/atom/ns#": "atom",
    "http://www.w3.org/2005/Atom": "atom",
    "http://www.w3.org/1999/02/22-rdf-syntax-ns#": "rdf",
}
# Fallback namespaces for prefixes that a feed uses without declaring them.
_DEFAULT_PREFIXES = {
    "": "",
    "atom": "atom",
    "content": "content",
    "dc": "dc",
    "dcterms": "dc",
    "rdf": "rdf",
}

# Candidate elements for each field, in priority order. Unprefixed names use the entry's own namespace.
_ITEM_FIELDS = {
    "title": ["title", "dc:title"],
    "published": ["pubDate", "dc:issued", "atom:published"],
    "updated": ["dc:date", "dc:modified", "atom:updated"],
    "author": ["author", "dc:creator"],
    "summary": ["description", "dc:description", "content:encoded"],
}
_ATOM_FIELDS = {
    "title": ["title"],
    "published": ["published", "issued", "dc:issued"],
    "updated": ["updated", "modified", "dc:date"],
    "author": ["author/name", "dc:creator"],
    "summary": ["summary", "content"],
}

_FEED_SCHEMA = build_schema(dialect=STRING, entries=ArrayType(ENTRY))
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:")


def parse_feed(body: Column, feed_url: Column) -> Column:
    """Parse a UTF-8 document into a struct of `dialect` and `entries`, or null if it is not a well-formed feed."""

    def parse_feeds(bodies: pa.Array, urls: pa.Array) -> pa.Array:
        feeds = (
            _read_feed(document.as_py() or b"", url.as_py() or "")
            for document, url in zip(bodies, urls)
        )
        return to_arrow(feeds, to_arrow_type(_FEED_SCHEMA))

    return arrow_udf(parse_feeds, _FEED_SCHEMA)(body.cast("binary"), feed_url)


def resolve_link_column(link: Column, base: Column) -> Column:
    """Apply `resolve_link` to each row, preserving null links."""

    def resolve_links(links: pa.Array, bases: pa.Array) -> pa.Array:
        pairs = zip(links.to_pylist(), bases.to_pylist())
        return pa.array(
            [href and resolve_link(base_url or "", href) for href, base_url in pairs],
            pa.string(),
        )

    return arrow_udf(resolve_links, STRING)(link, base)


def resolve_link(base: str, link: str) -> str:
    """Resolve a link against the base URL where possible. Absolute links are returned unchanged."""
    try:
        return link if _SCHEME.match(link) else urljoin(base, link)
    except ValueError:
        return link


class _Node(NamedTuple):
    """An XML element with its resolved name and the namespace prefixes and base URL in scope."""

    element: Element
    namespace: str | None
    name: str
    prefixes: dict[str, str | None]
    base: str

    def find_all(self, path: str) -> Iterator["_Node"]:
        step, _, rest = path.partition("/")
        prefix, _, name = step.rpartition(":")
        candidates = (child for child in self.element if child.tag.endswith(name))
        for child in (
            _build_node(child, self.prefixes, self.base) for child in candidates
        ):
            if (child.namespace, child.name) == (prefix or self.namespace, name):
                yield from child.find_all(rest) if rest else [child]

    def text_of(self, paths: list[str]) -> str | None:
        first_matches = filter(
            None, (next(self.find_all(path), None) for path in paths)
        )
        return next(
            filter(None, (direct_text(node.element) for node in first_matches)), None
        )

    def link_to(self, target: str | None) -> str | None:
        return (
            resolve_link(self.base, target.strip())
            if target and not target.isspace()
            else None
        )


def _build_node(element: Element, prefixes: dict[str, str | None], base: str) -> _Node:
    for attribute, value in element.attrib.items():
        if attribute == "xmlns" or attribute.startswith("xmlns:"):
            prefixes = prefixes | {attribute.partition(":")[2]: NAMESPACES.get(value)}
        elif attribute == "xml:base":
            base = resolve_link(base, value.strip())
    prefix, _, name = element.tag.rpartition(":")
    return _Node(element, prefixes.get(prefix), name, prefixes, base)


def _read_feed(body: bytes, feed_url: str) -> dict | None:
    tree = parse_tree(body)
    root = None if tree is None else _build_node(tree, _DEFAULT_PREFIXES, feed_url)
    match root:
        case _Node(namespace="rdf", name="RDF"):
            return {
                "dialect": RSS1,
                "entries": [
                    _parse_rss_item(item) for item in root.find_all("rss:item")
                ],
            }
        case _Node(namespace="", name="rss"):
            return {
                "dialect": RSS2,
                "entries": [
                    _parse_rss_item(item) for item in root.find_all("channel/item")
                ],
            }
        case _Node(namespace="atom" | "", name="feed"):
            return {
                "dialect": ATOM,
                "entries": [
                    _parse_atom_entry(entry) for entry in root.find_all("entry")
                ],
            }
    return None


def _parse_rss_item(item: _Node) -> dict:
    permalinks = (
        guid
        for guid in item.find_all("guid")
        if guid.element.get("isPermaLink", "true") == "true"
    )
    link = next(item.find_all("link"), None) or next(permalinks, None)
    text_fields = {field: item.text_of(paths) for field, paths in _ITEM_FIELDS.items()}
    return text_fields | {"link": link and link.link_to(direct_text(link.element))}


def _parse_atom_entry(entry: _Node) -> dict:
    link = next(
        (
            link
            for link in entry.find_all("link")
            if link.element.get("rel", "alternate") == "alternate"
        ),
        None,
    )
    text_fields = {field: entry.text_of(paths) for field, paths in _ATOM_FIELDS.items()}
    return text_fields | {"link": link and link.link_to(link.element.get("href"))}
