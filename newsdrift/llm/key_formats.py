"""Detect private keys and signed tokens by their structure. Public keys and certificates are not secrets."""

import base64
import json
import math
import re

# Maximum size of a DER value with a two-byte length: seven times the size of a 16,384-bit RSA key.
MAX_KEY_BYTES = 2**16 + 4
# Enough bytes to read the outer tag, its length and the tag of its first child.
HEAD_BYTES = 8

# One-character codes for ASN.1 tags: INTEGER, BIT STRING, OCTET STRING, OBJECT IDENTIFIER, SEQUENCE, [0] and [1].
_TAGS = {
    0x02: "i",
    0x03: "b",
    0x04: "o",
    0x06: "d",
    0x30: "s",
    0xA0: "0",
    0xA1: "1",
    0x81: "1",
}
_CONSTRUCTED = 0x20
_MAX_DEPTH = 16

# The structure of each key format as a regex over tag codes. Parentheses enclose the children of a constructed value.
_DER_FORMATS = {
    "rsa_key": re.compile(r"s\(i{9}(s\(.*\))?\)"),
    "dsa_key": re.compile(r"s\(i{6}\)"),
    "ec_key": re.compile(r"s\(io(0\(.*\))?(1\(b\))?\)"),
    "pkcs8_key": re.compile(r"s\(is\(d.*\)o(0\(.*\))?1?\)"),
    "encrypted_key": re.compile(r"s\(s\(ds\(.*\)\)o\)"),
    "pkcs12_store": re.compile(r"s\(is\(d0\(o\)\)(s\(.*\))?\)"),
}

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes in bytes, per RFC 7518 and RFC 8037. An RSA signature is the same size as its key.
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 2049)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. A trailing character that cannot form a byte is ignored."""
    unpadded = text.rstrip("=")
    return base64.urlsafe_b64decode(
        unpadded[: len(unpadded) - (len(unpadded) % 4 == 1)] + "=="
    )


def max_key_size(header: bytes) -> float:
    """Return the maximum size of a key given its first `HEAD_BYTES`: 0 if not a key, infinity if no size is encoded."""
    if header.startswith(_OPENSSH_MAGIC[:HEAD_BYTES]):
        return math.inf
    if len(header) < HEAD_BYTES or _TAGS.get(header[0]) != "s":
        return 0
    start, end = _der_extent(header)
    return end if start < HEAD_BYTES and _TAGS.get(header[start]) in ("i", "s") else 0


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and size of the private key at the start of `data`, or None if it is absent or malformed."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_key", _openssh_size(data)
        structure, size = _parse_der_value(memoryview(data), _MAX_DEPTH)
    except ValueError:
        return None
    return next(
        (
            (key_type, size)
            for key_type, pattern in _DER_FORMATS.items()
            if pattern.fullmatch(structure)
        ),
        None,
    )


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check whether the parts form a JSON Web Signature with a known algorithm and a matching signature size."""
    try:
        valid_sizes = _SIGNATURE_SIZES[json.loads(decode_base64(header))["alg"]]
    except (ValueError, LookupError, TypeError, RecursionError):
        return False
    return len(decode_base64(signature)) in valid_sizes and len(payload) % 4 != 1


def _der_extent(data: bytes | memoryview) -> tuple[int, int]:
    """Return the start and end offsets of the first DER value's content, as declared by its header."""
    start = 2 + max(data[1] - 0x80, 0)
    return start, start + (data[1] if start == 2 else int.from_bytes(data[2:start]))


def _parse_der_value(data: memoryview, max_depth: int) -> tuple[str, int]:
    """Return the tag structure and size of the first DER value. Raises ValueError on inconsistent nested lengths."""
    if len(data) < 2 or data[1] == 0x80 or not max_depth:
        raise ValueError("not a value of definite length")
    start, end = _der_extent(data)
    if end > len(data):
        raise ValueError("a value is longer than what holds it")
    tag_code, children = _TAGS.get(data[0], "x"), []
    if not data[0] & _CONSTRUCTED:
        return tag_code, end
    while start < end:
        child, size = _parse_der_value(data[start:end], max_depth - 1)
        children.append(child)
        start += size
    return f"{tag_code}({''.join(children)})", end


def _openssh_size(data: bytes) -> int:
    """Return the key size by skipping the cipher, KDF name and options, key count, and public and private sections."""

    def skip_strings(offset: int, n_strings: int) -> int:
        for _ in range(n_strings):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    key_count_offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    end = skip_strings(key_count_offset + 4, 2)
    if int.from_bytes(data[key_count_offset : key_count_offset + 4]) != 1 or end > len(
        data
    ):
        raise ValueError("not one whole key")
    return end
