"""Tests for secret pattern matching and key validation. All credentials here are synthetic."""

import base64
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.key_formats import OPENSSH_MAGIC, match_key_at_start
from tablewright.llm.queries import secret_report
from tablewright.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.prose import (
    make_edge_case_rows,
    sha256,
    unordered,
    with_clashing_columns,
)


def random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *parts):
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data):
    return base64.b64encode(data).decode()


def make_jwt(header, signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


# Structurally valid dummy keys filled with random bytes.
ALGORITHM = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
KEYS = {
    "rsa_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(64 + n)) for n in range(8)),
    ),
    "dsa_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(20 + n)) for n in range(5)),
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, b"\x2a")),
    ),
    "pkcs8_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_private_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, b"\x2a"), ALGORITHM),
        encode_der(4, random_bytes(48)),
    ),
    "openssh_private_key": OPENSSH_MAGIC
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(random_bytes(51), random_bytes(136)),
}
ENCODINGS = [
    b64,
    lambda key: "\n".join(textwrap.wrap(b64(key), 64)),
    lambda key: "\\n".join(textwrap.wrap(b64(key), 70)),
    lambda key: key.hex().upper(),
]


def find_secrets_by_regex(text):
    keywords = "password|passwd|secret|token|api_?key"
    patterns = [
        (rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(PATTERN_KINDS, patterns)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_validated_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind not in PATTERN_KINDS
    ]


@pytest.mark.parametrize("kind", KEYS)
@pytest.mark.parametrize("encode", ENCODINGS)
def test_detects_complete_key_and_rejects_truncated_key(kind, encode):
    key = encode(KEYS[kind])
    assert find_validated_secrets(f"é here:\n{key}\nand more") == [(kind, key)]
    assert find_validated_secrets(encode(KEYS[kind][:-3])) == []


def test_detects_base64_encoded_key_file():
    encoded_pem = b64(
        f"-----BEGIN-----\n{b64(KEYS['ec_private_key'])}\n-----END-----".encode()
    )
    assert find_validated_secrets(f"tls.key: {encoded_pem}") == [
        ("ec_private_key", encoded_pem)
    ]


@pytest.mark.parametrize("kind", KEYS)
@pytest.mark.parametrize("newline", ["\n", "\r\n", "\n\t", "\\n", " "])
def test_detects_pem_key_in_json_string(kind, newline):
    body = newline.join(textwrap.wrap(b64(KEYS[kind]), 64))
    pem = newline.join(
        ["-----BEGIN PRIVATE KEY-----", body, "-----END PRIVATE KEY-----"]
    )
    assert find_validated_secrets(json.dumps({"private_key": pem})) == [
        (kind, json.dumps(body)[1:-1])
    ]


@pytest.mark.parametrize("kind", KEYS)
@pytest.mark.parametrize("encode", ENCODINGS)
def test_detects_key_at_any_offset_in_encoded_text(kind, encode):
    key = encode(KEYS[kind])
    assert [find_validated_secrets(f"{'A' * n}{key} and more") for n in range(9)] == [
        [(kind, key)]
    ] * 9


def test_double_encoded_secret_span_excludes_surrounding_words():
    token = b64(make_jwt({"alg": "HS256"}, 32).encode()).rstrip("=")
    assert (
        find_validated_secrets(f"{token} and more\\n {token} also")
        == [("signed_token", token)] * 2
    )
    key = " ".join(
        textwrap.wrap(b64(b64(KEYS["rsa_private_key"]).encode()).rstrip("="), 76)
    )
    assert find_validated_secrets(f"file:\\n{key} and more") == [
        ("rsa_private_key", key)
    ]


def test_detects_all_keys_on_adjacent_lines():
    key = b64(KEYS["pkcs8_private_key"])
    assert (
        find_validated_secrets("\n".join([b64(random_bytes(48)), key, key]))
        == [("pkcs8_private_key", key)] * 2
    )


def test_validation_rejects_false_positives():
    public_key = encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(33)))
    bad_length_key = KEYS["pkcs8_private_key"].replace(
        ALGORITHM, b"\x30\x04" + ALGORITHM[2:]
    )
    texts = [
        b64(public_key),
        b64(bad_length_key),
        b64(random_bytes(300)),
        random_bytes(64).hex(),
    ]
    texts += [make_jwt({"alg": "HS256"}, 33), make_jwt({"typ": "JWT"}, 32)]
    assert [find_validated_secrets(text) for text in texts] == [[]] * len(texts)


@pytest.mark.parametrize(
    "algorithm, size", [("HS256", 32), ("RS256", 256), ("ES512", 132)]
)
def test_detects_signed_jwts(algorithm, size):
    token = make_jwt({"alg": algorithm}, size)
    assert find_validated_secrets(f"Bearer {token}.") == [("signed_token", token)]


@settings(deadline=None)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 47), st.binary(max_size=4))
def test_corrupted_keys_do_not_crash_parser(key, offset, replacement):
    corrupted = key[:offset] + replacement + key[offset + 1 :]
    match = match_key_at_start(corrupted)
    assert match is None or match.size <= len(corrupted)


def test_report_matches_regex_reference(spark, sample_dir, sample_texts):
    def make_expected_row(doc_id, spans):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            doc_id,
            *map(serialized.count, PATTERN_KINDS),
            sha256(serialized),
            serialized,
        )

    expected = unordered(
        make_expected_row(doc_id, find_secrets_by_regex(text))
        for doc_id, text in sample_texts.items()
    )
    assert unordered(secret_report(spark, sample_dir)) == expected


def test_random_fragments_and_edge_cases_match_regex_reference(corpus):
    parts = [
        "Token",
        "toKen",
        "API_KEY",
        "=",
        ": '",
        " ",
        "AKIA",
        "ABCDEF7",
        "abcdef01",
        "😀",
    ]
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(parts, k=12))) for n in range(100, 1100)
    ]
    actual = scan_secrets(with_clashing_columns(corpus(rows))).collect()
    expected = unordered((doc_id, find_secrets_by_regex(text)) for doc_id, text in rows)
    assert (
        unordered((doc_id, list(map(tuple, spans))) for doc_id, spans in actual)
        == expected
    )
    assert scan_secrets(corpus([])).count() == 0


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_text(corpus):
    token = make_jwt({"alg": "HS256"}, 32)
    secrets = [f"password={'ab' * 10}", b64(KEYS["ec_private_key"]), token]

    def make_docs(values):
        texts = [f"é {value} rest" for value in values]
        return with_clashing_columns(
            corpus([*make_edge_case_rows(), *enumerate(texts, 100), (99, "a token")])
        )

    assert unordered(redact_secrets(make_docs(secrets), "***")) == unordered(
        make_docs(["***"] * 3)
    )
