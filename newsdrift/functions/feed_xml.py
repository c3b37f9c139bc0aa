"""Entry extraction from RSS and Atom documents.

Spark's `from_xml` cannot distinguish a malformed document from one with unexpected fields, and `xpath` fails the
whole task on the first malformed document, so tasks use Python's built-in XML parser instead.
"""

import codecs
import re
from collections.abc import Iterable
from contextlib import suppress
from itertools import batched
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType

from newsdrift.schemas import ENTRY

_DOCUMENTS_PER_SLICE = 64
_ARROW_ENTRIES = pa.list_(pa.struct([(name, pa.string()) for name in ENTRY.names]))
_DECLARED_ENCODING = re.compile(
    rb"""\s*<\?xml\s[^>]*?encoding\s*=\s*["']([\w.-]+)["']"""
)
# Leading bytes that identify UTF-16 and UTF-32: a byte order mark or the encoded opening `<`.
_ENCODING_SIGNATURES = {
    codecs.BOM_UTF32_LE: "utf-32",
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
} | {
    "<".encode(name): name
    for name in ("utf-32-le", "utf-32-be", "utf-16-le", "utf-16-be")
}

# Maps the surrogates that `surrogateescape` emits for undecodable bytes to their windows-1252 characters.
_CP1252_FALLBACK = {
    0xDC00 + byte: bytes([byte]).decode("windows-1252", "replace")
    for byte in range(128, 256)
}


def parse_entries(body: Column) -> Column:
    """Parse a UTF-8 document into an array of entries; null if it is malformed or its root is not `rss` or `feed`."""
    return arrow_udf(_parse_documents, ArrayType(ENTRY))(body.cast("binary"))


def decode_document(content: bytes, encoding: str | None = None) -> str:
    """Decode an XML file using `encoding`, or else the encoding detected from its leading bytes or declaration.

    Defaults to UTF-8 if no usable encoding is found. Invalid bytes do not affect the surrounding text; in UTF-8 they
    are decoded as windows-1252, which is almost always correct. A truncated final character is dropped.
    """
    detected = next(
        (
            name
            for signature, name in _ENCODING_SIGNATURES.items()
            if content.startswith(signature)
        ),
        None,
    )
    codec = codecs.lookup(
        encoding or detected or _declared_encoding(content) or "utf-8"
    )
    try:
        return codec.incrementaldecoder().decode(content)
    except UnicodeDecodeError:
        errors = "surrogateescape" if codec.name == "utf-8" else "replace"
        return (
            codec.incrementaldecoder(errors).decode(content).translate(_CP1252_FALLBACK)
        )


def parse_tree(body: bytes) -> Element | None:
    """Parse a UTF-8 document and return its root, or None if it is malformed. Namespace prefixes are not resolved."""
    parser = expat.ParserCreate("UTF-8")
    builder = TreeBuilder()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return None
    return builder.close()


def direct_text(element: Element | None) -> str | None:
    """Return the element's trimmed text, excluding text inside child elements, or None if it is empty."""
    if element is None:
        return None
    fragments = [element.text, *(child.tail for child in element)]
    return "".join(filter(None, fragments)).strip() or None


def to_arrow(documents: Iterable, data_type: pa.DataType) -> pa.Array:
    """Convert parsed documents to an Arrow array in small batches, as Python objects use several times more memory."""
    slices = (
        pa.array(batch, data_type) for batch in batched(documents, _DOCUMENTS_PER_SLICE)
    )
    return pa.concat_arrays([pa.array([], data_type), *slices])


def _declared_encoding(content: bytes) -> str | None:
    """Return the declared encoding if it is supported and decodes the XML declaration the same way as ASCII."""
    if declaration := _DECLARED_ENCODING.match(content):
        with suppress(LookupError, UnicodeError):
            if declaration[0].decode(declaration[1].decode()) == declaration[0].decode(
                "ascii"
            ):
                return declaration[1].decode()
    return None


def _parse_documents(bodies: pa.Array) -> pa.Array:
    return to_arrow(
        (_extract_entries(body.as_py() or b"") for body in bodies), _ARROW_ENTRIES
    )


def _extract_entries(body: bytes) -> list[dict] | None:
    root = parse_tree(body)
    if root is None:
        return None
    if root.tag == "rss":
        return [_parse_rss_entry(item) for item in root.findall("channel/item")]
    if root.tag == "feed":
        return [_parse_atom_entry(entry) for entry in root.findall("entry")]
    return None


def _parse_rss_entry(item: Element) -> dict:
    get_child = _first_child_by_tag(item).get
    return {
        "link": direct_text(get_child("link")),
        "title": direct_text(get_child("title")),
        "published": direct_text(get_child("pubDate")),
        "updated": direct_text(get_child("dc:date")),
        "author": direct_text(get_child("author"))
        or direct_text(get_child("dc:creator")),
        "summary": direct_text(get_child("description")),
    }


def _parse_atom_entry(entry: Element) -> dict:
    get_child = _first_child_by_tag(entry).get
    links = (
        link
        for link in entry.findall("link")
        if link.get("rel", "alternate") == "alternate"
    )
    link = next(links, None)
    author = get_child("author")
    return {
        "link": None if link is None else link.get("href", "").strip() or None,
        "title": direct_text(get_child("title")),
        "published": direct_text(get_child("published")),
        "updated": direct_text(get_child("updated")),
        "author": None if author is None else direct_text(author.find("name")),
        "summary": direct_text(get_child("summary")),
    }


def _first_child_by_tag(parent: Element) -> dict[str, Element]:
    return {child.tag: child for child in reversed(parent)}
