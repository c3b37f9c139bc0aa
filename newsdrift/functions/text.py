"""Text expressions for whitespace handling, word extraction, search normalization and markup removal."""

import html
import re
import unicodedata
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    lit,
    regexp_replace,
    substring,
)

from newsdrift.schemas import STRING

# Unicode whitespace that Python and Arrow split on. Includes no-break spaces but not zero-width spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Regex character class bodies. Java's built-in \s and \w match different character sets.
SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
WORD = r"\p{L}\p{N}_"

# Maps typographic quotes and dashes to their ASCII equivalents.
PLAIN_PUNCTUATION = {"‘": "'", "’": "'", "“": '"', "”": '"', "–": "-", "—": "-"}

# Unicode ranges for pictographs and their modifiers (joiners, variation selectors and skin tones).
_PICTOGRAPHS = r"\u2600-\u27bf\u2b00-\u2bff\U0001f300-\U0001faff"
_MODIFIERS = r"\u200d\ufe0f\U0001f3fb-\U0001f3ff"
_EMOJI = re.compile(f"[{_PICTOGRAPHS}][{_MODIFIERS}]*")
_CDATA_OR_ENTITY = re.compile(r"<!\[CDATA\[(.*?)\]\]>|&#?\w{1,32};", re.DOTALL)
_HIDDEN_MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
_INLINE_TAG = r"(?i)</?(?:a|b|i|u|em|strong|span)(?:\s[^<>]*)?>"
_ANY_TAG = r"</?[A-Za-z][^<>]*>"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def truncate(text: Column | str, length: int) -> Column:
    """Truncate to `length` code points. Null becomes an empty string."""
    return substring(null_to_empty(text), 1, length)


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def words_only(text: Column | str, keep: str = "") -> Column:
    """Extract runs of word characters and characters in `keep`, and join them with single spaces."""
    return F.trim(regexp_replace(text, f"[^{WORD}{keep}]+", " "))


def search_form(text: Column | str) -> Column:
    """Normalize text for name matching: NFC, ASCII quotes and dashes, lowercase and collapsed whitespace.

    Spark has no Unicode normalization, so a Python UDF is required, and the other steps are cheapest in the same UDF.
    """
    return _map_strings(_normalize_for_search, text)


def describe_emoji(
    text: Column | str, descriptions: Mapping[str, str] | None = None
) -> Column:
    """Replace each emoji with its description, padded with spaces.

    Uses Unicode names by default. If `descriptions` is given (keyed by single code point), unmapped emoji are kept.
    """
    if descriptions is None:
        return _map_strings(_replace_emoji_with_names, text)
    replacements = str.maketrans(
        {symbol: f" {description} " for symbol, description in descriptions.items()}
    )
    no_ascii_keys = not any(map(str.isascii, descriptions))
    return _map_strings(
        lambda s: s if s.isascii() and no_ascii_keys else s.translate(replacements),
        text,
    )


def decode_references(text: Column | str) -> Column:
    """Unwrap CDATA sections and decode HTML entities in a single pass. Bare ampersands are preserved."""
    return _map_strings(_decode_references, text)


def strip_markup(markup: Column | str) -> Column:
    """Extract the visible text from HTML and collapse whitespace."""
    visible = regexp_replace(markup, _HIDDEN_MARKUP, " ")
    stripped = regexp_replace(regexp_replace(visible, _INLINE_TAG, ""), _ANY_TAG, " ")
    return F.trim(regexp_replace(decode_references(stripped), f"[{SPACE}]+", " "))


def _normalize_for_search(text: str) -> str:
    if not text.isascii():
        text = unicodedata.normalize("NFC", text)
        for typographic, plain in PLAIN_PUNCTUATION.items():
            text = text.replace(typographic, plain)
    return " ".join(text.lower().split())


def _replace_emoji_with_names(text: str) -> str:
    return (
        text
        if text.isascii()
        else _EMOJI.sub(
            lambda match: f" {unicodedata.name(match[0][0], '').lower()} ", text
        )
    )


def _decode_references(text: str) -> str:
    return _CDATA_OR_ENTITY.sub(
        lambda match: html.unescape(match[0]) if match[1] is None else match[1], text
    )


def _map_strings(convert: Callable[[str], str], column: Column | str) -> Column:
    def convert_strings(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and convert(text) for text in texts.to_numpy(zero_copy_only=False)],
            texts.type,
        )

    return arrow_udf(convert_strings, STRING)(column)
