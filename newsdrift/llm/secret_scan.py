"""Detect and redact secrets.

Three plaintext patterns are always reported: `assign` (the value assigned to a password, secret, token or API key),
`access` (a cloud access key id) and `hex` (a long lowercase hexadecimal string).

Other base64 and hexadecimal strings are mostly false positives, so they are decoded and reported only if they pass
validation (see `key_formats`) as a private key, a `signed_token`, or `encoded` text that itself contains a secret.
"""

import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from newsdrift.llm.key_formats import (
    HEAD_BYTES,
    MAX_KEY_BYTES,
    max_key_size,
    decode_base64,
    is_signed_token,
    detect_private_key,
)

PLAIN_KINDS = ("assign", "access", "hex")
REDACTION = "[REDACTED]"

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 6
_AWS_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]{14,})\.([\w-]*)\.([\w-]{43,})", re.ASCII)
# The shortest secret, "token=" plus its value, is 12 bytes: 16 characters in base64 and 24 in hexadecimal.
_SINGLE_RUN = r"[A-Za-z0-9+/_-]{16,}"
# Prefilter: any text with a reportable secret matches this pattern, and Arrow rules out the rest much faster.
_ANY_CANDIDATE = "|".join(
    [
        _ASSIGN.pattern,
        _AWS_ACCESS_KEY.pattern,
        _HEX.pattern,
        _SINGLE_RUN,
        r"([0-9A-Fa-f]{2}:){8}",
    ]
)
# A literal or JSON-escaped line break, followed by optional indentation.
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_LINE = r"[\w+/-]{32,}"
_LAST_LINE = r"[\w+/]+(?:-[\w+/]+)*"
_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class DecodingLimits(NamedTuple):
    """Limits on the number of nested encoding `layers` to decode and the size of keys to parse."""

    layers: int = 2
    max_key_bytes: int = MAX_KEY_BYTES


class Span(NamedTuple):
    """Location of a secret, from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class _Encoding(NamedTuple):
    """`run` matches encoded text, possibly multiline; `digits` matches its segments; each digit encodes `bits` bits."""

    run: re.Pattern
    digits: re.Pattern
    bits: int
    decode: Callable[[str], bytes]


_ENCODINGS = (
    _Encoding(
        run=re.compile(
            rf"(?<!\\)(?:{_LINE}(?:(?:{_LINE_BREAK}| ){_LINE})*(?:(?:{_LINE_BREAK}| ){_LAST_LINE})?|{_SINGLE_RUN})=*",
            re.ASCII,
        ),
        digits=re.compile(r"(?<!\\)[\w+/=-]+", re.ASCII),
        bits=6,
        decode=decode_base64,
    ),
    _Encoding(
        run=re.compile(
            rf"(?:[0-9A-Fa-f]{{24}}|(?:[0-9A-Fa-f]{{2}}:){{8}})(?:(?:{_LINE_BREAK})?[0-9A-Fa-f]{{2}}:?)*"
        ),
        digits=re.compile(r"[0-9A-Fa-f]+"),
        bits=4,
        decode=bytes.fromhex,
    ),
)


def secret_spans(
    text: Column | str,
    decoding: DecodingLimits = DecodingLimits(),
    with_names: bool = False,
) -> Column:
    """Apply `find_secrets` to a text column, returning an array of (`kind`, `start`, `end`) structs."""

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan_texts(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, _ANY_CANDIDATE).to_pylist()
        spans = [
            find_secrets(texts[i].as_py(), decoding, with_names) if matched else []
            for i, matched in enumerate(candidate_mask)
        ]
        return pa.array(spans, _SPANS)

    return scan_texts(text)


def scan_documents(
    docs: DataFrame,
    decoding: DecodingLimits = DecodingLimits(),
    with_names: bool = False,
) -> DataFrame:
    """Scan the full text of each row, including duplicates, and return `doc_id` and the secret `spans`.

    Null or empty text has no spans. See `find_secrets` for `with_names`. Other columns are ignored, and empty input
    returns no rows.
    """
    return docs.select(
        "doc_id", secret_spans("text", decoding, with_names).alias("spans")
    )


def redact_documents(
    docs: DataFrame, decoding: DecodingLimits = DecodingLimits()
) -> DataFrame:
    """Apply `redact` to `text`, preserving all rows and columns. Nulls and texts without secrets are unchanged."""

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, _ANY_CANDIDATE).fill_null(
            False
        )
        redacted = [
            redact(text, decoding) for text in texts.filter(candidate_mask).to_pylist()
        ]
        return pc.replace_with_mask(
            texts, candidate_mask, pa.array(redacted, texts.type)
        )

    return docs.withColumn("text", redact_texts("text"))


def find_secrets(
    text: str, decoding: DecodingLimits = DecodingLimits(), with_names: bool = False
) -> list[Span]:
    """Return all secret spans sorted by start offset. On ties, plaintext kinds come first, in `PLAIN_KINDS` order.

    Spans of different kinds may overlap. An `assign` span covers only the value unless `with_names` is set, in which
    case it covers the full match, starting at the key name.
    """
    assignments = (
        match
        for match in _ASSIGN.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    )
    spans = [
        Span("assign", *match.span(0 if with_names else 1)) for match in assignments
    ]
    spans += [Span("access", *match.span()) for match in _AWS_ACCESS_KEY.finditer(text)]
    spans += [Span("hex", *match.span()) for match in _HEX.finditer(text)]
    tokens = (
        match for match in _JWT.finditer(text) if is_signed_token(*match.groups())
    )
    spans += [Span("signed_token", *match.span()) for match in tokens]
    for encoding in _ENCODINGS if decoding.layers else ():
        spans += [
            span
            for match in encoding.run.finditer(text)
            for span in _find_encoded_secrets(match, encoding, decoding)
        ]
    return sorted(spans, key=lambda span: span.start)


def redact(text: str, decoding: DecodingLimits = DecodingLimits()) -> str:
    """Replace each secret with `REDACTION`, merging overlapping spans."""
    clean_parts, offset = [], 0
    for span in find_secrets(text, decoding):
        if span.start >= offset:
            clean_parts.append(text[offset : span.start])
        offset = max(offset, span.end)
    return REDACTION.join([*clean_parts, text[offset:]])


def _find_encoded_secrets(
    match: re.Match, encoding: _Encoding, decoding: DecodingLimits
) -> list[Span]:
    """Find private keys starting on any line of a match, or else report the full match if it decodes to a secret.

    A key's end is taken from its own length fields, since adjacent lines may be unrelated text that only looks
    encoded. For the same reason, the last line is also checked separately.
    """
    segments = list(encoding.digits.finditer(match.string, *match.span()))
    encoded = "".join(segment[0] for segment in segments)
    offsets = [0, *accumulate(len(segment[0]) for segment in segments)]
    spans = []
    for segment, start in zip(segments, offsets):
        n_bytes = min(
            max_key_size(encoding.decode(encoded[start : start + 2 * HEAD_BYTES])),
            decoding.max_key_bytes,
        )
        if n_bytes and not (spans and segment.start() < spans[-1].end):
            if key := detect_private_key(
                encoding.decode(encoded[start : start + 2 * n_bytes])[:n_bytes]
            ):
                kind, size = key
                last_index = bisect_left(offsets, start + 8 * size / encoding.bits) - 1
                spans.append(Span(kind, segment.start(), segments[last_index].end()))
    if not spans and _contains_secret(encoding.decode(encoded), decoding):
        return [Span("encoded", *match.span())]
    has_trailing_segment = len(segments) > 1 and not (
        spans and segments[-1].start() < spans[-1].end
    )
    if has_trailing_segment and _contains_secret(
        encoding.decode(segments[-1][0]), decoding
    ):
        spans.append(Span("encoded", *segments[-1].span()))
    return spans


def _contains_secret(decoded: bytes, decoding: DecodingLimits) -> bool:
    nested_spans = find_secrets(
        decoded.decode("latin-1"), decoding._replace(layers=decoding.layers - 1)
    )
    return any(span.kind != "hex" for span in nested_spans)
