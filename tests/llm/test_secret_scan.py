"""Tests for secret detection by pattern matching and structural validation. All keys, tokens and passwords are synthetic."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from newsdrift.llm.queries import read_table, secret_report
from newsdrift.llm.secret_scan import (
    DecodingLimits,
    find_secrets,
    redact,
    redact_documents,
    scan_documents,
)
from tests.llm.corpus import make_documents, make_edge_case_documents
from tests.support import get_test_data_dir, collect_as_map, collect_rows

random_bytes = random.Random(20).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def make_jwt(header: object, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        random_bytes(signature_length),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


VERSION = encode_der(2, b"\0")
ALGORITHM = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
SSH_SINGLE_KEY_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + b"\0\0\0\1"
)
KEYS = {
    "rsa_key": encode_der(
        0x30, VERSION, *(encode_der(2, random_bytes(64)) for _ in range(8))
    ),
    "dsa_key": encode_der(
        0x30, VERSION, *(encode_der(2, random_bytes(41)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
        encode_der(0xA1, encode_der(3, random_bytes(66))),
    ),
    "pkcs8_key": encode_der(
        0x30, VERSION, ALGORITHM, encode_der(4, encode_der(4, random_bytes(32)))
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(
            0x30,
            encode_der(6, random_bytes(9)),
            encode_der(0x30, encode_der(4, random_bytes(8))),
        ),
        encode_der(4, random_bytes(64)),
    ),
    "openssh_key": SSH_SINGLE_KEY_HEADER
    + encode_ssh_strings(random_bytes(51), random_bytes(136)),
}
KEY_ENCODERS = {
    "one line": b64,
    "lines": lambda key: "\r\n  ".join(textwrap.wrap(b64(key), 64)),
    "escaped lines": lambda key: "\\n".join(textwrap.wrap(b64(key), 70)),
    "hex": lambda key: key.hex().upper(),
    "hex with colons": lambda key: key.hex(":"),
}
PLAINTEXT_CASES = {
    'PassWord\' = "abc.d-f" x': [("assign", 13, 20)],
    "token=short apikey:sixsix": [("assign", 19, 25)],
    "token=token =abcdefg": [],
    "to\N{KELVIN SIGN}en=abcdefg": [],
    "📈 AKIA" + "A" * 16 + " AKIA" + "B" * 15: [("access", 2, 22)],
    "secret=" + "0a" * 12 + " " + "f" * 23: [("assign", 7, 31), ("hex", 7, 31)],
}


@pytest.mark.parametrize("text", PLAINTEXT_CASES)
def test_detects_plaintext_secrets(text):
    assert find_secrets(text) == PLAINTEXT_CASES[text]


@pytest.mark.parametrize("spelling", KEY_ENCODERS)
@pytest.mark.parametrize("kind", KEYS)
@pytest.mark.parametrize("after", ["\n-----END KEY-----", " and more", "\nA line"])
def test_detects_complete_keys_and_ignores_truncated_keys(kind, spelling, after):
    def find_non_hex_secrets(text: str) -> list:
        # A long run of digits inside a key also matches the plaintext hex pattern.
        return [span for span in find_secrets(text) if span.kind != "hex"]

    key = KEY_ENCODERS[spelling](KEYS[kind])
    assert find_non_hex_secrets(f"é-----\n{key}{after}") == [(kind, 7, 7 + len(key))]
    assert find_non_hex_secrets(f"-----\\n{key}{after}") == [(kind, 7, 7 + len(key))]
    assert find_non_hex_secrets(KEY_ENCODERS[spelling](KEYS[kind][:-6]) + after) == []


def test_detects_keys_on_consecutive_lines():
    key = b64(KEYS["pkcs8_key"])
    assert find_secrets(f"{b64(random_bytes(48))}\n{key}\n{key}") == [
        ("pkcs8_key", 65, 129),
        ("pkcs8_key", 130, 194),
    ]


def test_detects_jwts_and_encoded_secrets():
    for header, signature_length in [
        ({"alg": "HS256", "typ": "JWT"}, 32),
        ({"kid": 1, "alg": "RS256"}, 256),
    ]:
        assert find_secrets(
            f"Bearer {(token := make_jwt(header, signature_length))}."
        ) == [("signed_token", 7, 7 + len(token))]
    encoded_pem = b64(
        f"-----BEGIN KEY-----\n{b64(KEYS['ec_key'])}\n-----END KEY-----".encode()
    )
    assert find_secrets(f"data: {encoded_pem}") == [
        ("encoded", 6, 6 + len(encoded_pem))
    ]


def test_detects_encoded_minimum_length_secrets(spark):
    secrets = [b"token=sixsix", b"password=hunter22", b"AKIA" + b"A" * 16]
    encoded_secrets = [*map(b64, secrets), secrets[0].hex().upper()]
    cases = [
        (prefix, encoded)
        for prefix in ("see", "internationalization", "x" * 33)
        for encoded in encoded_secrets
    ]
    texts = [f"{prefix} {encoded} here" for prefix, encoded in cases]
    for text, (prefix, encoded) in zip(texts, cases):
        assert find_secrets(text) == [
            ("encoded", len(prefix) + 1, len(prefix) + 1 + len(encoded))
        ]
    redacted = collect_as_map(
        redact_documents(make_documents(spark, texts)), "doc_id", "text"
    )
    assert redacted == {
        doc_id: f"{prefix} [REDACTED] here" for doc_id, (prefix, _) in enumerate(cases)
    }


def test_no_false_positives_on_secret_like_strings():
    public_key = encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(33)))
    wrong_inner_length = KEYS["pkcs8_key"].replace(
        ALGORITHM, b"\x30\x06" + ALGORITHM[2:]
    )
    deeply_nested_der = b""
    for _ in range(2000):
        deeply_nested_der = encode_der(0x30, deeply_nested_der)
    payloads = [
        public_key,
        wrong_inner_length,
        deeply_nested_der,
        b"plain words " * 9,
        *(b"0" + random_bytes(60) for _ in range(2000)),
    ]
    invalid_jwts = [
        make_jwt({"alg": "HS256"}, 33),
        make_jwt({"typ": "JWT", "alg": []}, 32),
        make_jwt({"name": "no algorithm"}, 32),
    ]
    assert not any(
        map(
            find_secrets, [*map(b64, payloads), *invalid_jwts, "-" * 80, "eyJ" * 50_000]
        )
    )


def test_decoding_depth_and_max_key_size_are_configurable(spark):
    texts = [b64(b64(b64(b"password=made-up").encode()).encode()), b64(KEYS["rsa_key"])]

    def detect_secret_kinds(limits: DecodingLimits) -> list:
        return [
            kinds
            for (kinds,) in scan_documents(make_documents(spark, texts), limits)
            .select("spans.kind")
            .collect()
        ]

    assert detect_secret_kinds(DecodingLimits()) == [[], ["rsa_key"]]
    assert detect_secret_kinds(DecodingLimits(layers=3, max_key_bytes=20)) == [
        ["encoded"],
        [],
    ]


def test_report_digest_matches_plaintext_regex_reference(spark):
    patterns = {
        "assign": (
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }

    def compute_digest(text: str) -> str:
        matches = [
            (match.start(), f"{kind}:{match.start()}:{match.end()}")
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        return hashlib.sha256(
            ",".join(
                span for _, span in sorted(matches, key=lambda item: item[0])
            ).encode()
        ).hexdigest()

    texts = collect_as_map(
        read_table(spark, get_test_data_dir("sf0.01"), "documents"), "doc_id", "text"
    )
    expected = {doc_id: compute_digest(text or "") for doc_id, text in texts.items()}
    assert len(set(expected.values())) > 5
    assert (
        collect_as_map(
            secret_report(spark, get_test_data_dir("sf0.01")), "doc_id", "base_sha256"
        )
        == expected
    )


def test_report_assignment_spans_include_key_name(spark, tmp_path):
    texts = [
        f'📈 Token = "{"0a" * 12}"',
        f"api_key:AKIA{'A' * 16}",
        "secret=short",
        None,
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected_spans = dict(
        enumerate(["assign:2:35,hex:11:35", "assign:0:28,access:8:28", "", ""])
    )
    report_df = secret_report(spark, str(tmp_path))
    assert collect_as_map(report_df, "doc_id", "spans") == expected_spans
    assert collect_as_map(report_df, "doc_id", "base_sha256") == {
        n: hashlib.sha256(expected_spans[n].encode()).hexdigest()
        for n in expected_spans
    }


def test_redaction_merges_overlapping_spans():
    assert (
        redact(f"a token={'0a' * 12} b {b64(KEYS['rsa_key'])}.")
        == "a token=[REDACTED] b [REDACTED]."
    )


def test_spark_scan_matches_local_scan_including_long_documents(spark):
    texts = [
        *PLAINTEXT_CASES,
        *(encode(KEYS["ec_key"]) for encode in KEY_ENCODERS.values()),
        make_jwt({"alg": "HS256"}, 32),
    ]
    texts.append("word " * 200_000 + "passwd=made-up")
    actual = collect_as_map(
        scan_documents(make_documents(spark, texts)), "doc_id", "spans"
    )
    assert actual == {
        doc_id: [span._asdict() for span in find_secrets(text)]
        for doc_id, text in enumerate(texts)
    }
    assert collect_as_map(
        redact_documents(make_documents(spark, texts)), "doc_id", "text"
    ) == dict(enumerate(map(redact, texts)))


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert [row.spans for row in scan_documents(docs).collect()] == [[]] * 10
    assert collect_rows(redact_documents(docs)) == collect_rows(docs)
    assert scan_documents(docs.limit(0)).isEmpty()
