"""Detect private keys in decoded bytes by parsing their DER or OpenSSH structure.

Public keys and certificates also parse, but they are not secrets and match none of the layouts.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Maps the DER tags used in key files to their one-letter codes in a layout string.
_DER_TAG_CODES = {
    0x02: "i",
    0x03: "b",
    0x04: "o",
    0x05: "n",
    0x06: "d",
    0xA0: "x",
    0xA1: "x",
    0x81: "x",
}
_DER_SEQUENCE_TAG = 0x30
_MAX_NESTING = 8

# Field layout of each key type (RFC 8017, 5915 and 5958). "0" and "1" are version numbers, and
# parentheses enclose a sequence.
_KEY_LAYOUT_PATTERNS = {
    "rsa_private_key": r"\([01][01i]{8}(\(.*\))?\)",
    "dsa_private_key": r"\(0[01i]{5}\)",
    "ec_private_key": r"\(1ox{0,2}\)",
    "pkcs8_private_key": r"\([01]\(d.*\)ox{0,2}\)",
    "encrypted_private_key": r"\(\(d\(.*\)\)o\)",
}

OPENSSH_MAGIC = b"openssh-key-v1\0"
_KEY_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (bytes([_DER_SEQUENCE_TAG]), OPENSSH_MAGIC)))
)

# Several times the size of a 16,384-bit RSA key.
MAX_KEY_BYTES = 1 << 16


class KeyMatch(NamedTuple):
    """The type and size in bytes of a detected private key."""

    kind: str
    size: int


def find_keys(data: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each complete private key at any offset in ``data``."""
    last_end = 0
    for start in map(re.Match.start, _KEY_START_PATTERN.finditer(data)):
        if start >= last_end and (
            key := match_key_at_start(data[start : start + MAX_KEY_BYTES])
        ):
            last_end = start + key.size
            yield key.kind, start, last_end


def match_key_at_start(data: bytes) -> KeyMatch | None:
    """Match a complete private key at the start of ``data``, or return None."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return KeyMatch("openssh_private_key", _find_openssh_end(data))
        layout, end = _parse_der_element(data, 0, len(data), 0)
    except ValueError:
        return None
    kinds = (
        kind
        for kind, pattern in _KEY_LAYOUT_PATTERNS.items()
        if re.fullmatch(pattern, layout)
    )
    return next((KeyMatch(kind, end) for kind in kinds), None)


def _parse_der_element(
    data: bytes, offset: int, limit: int, depth: int
) -> tuple[str, int]:
    """Return a DER element's layout and end offset. A sequence's fields must fill it exactly."""
    tag = _read_uint(data, offset, 1)
    size = _read_uint(data, offset + 1, 1)
    offset = offset + 2
    if size > 0x80:
        size, offset = _read_uint(data, offset, size - 0x80), offset + size - 0x80
    end = offset + size
    if end > limit or depth > _MAX_NESTING:
        raise ValueError("The element overruns what holds it")
    if tag != _DER_SEQUENCE_TAG:
        tag_code = _DER_TAG_CODES.get(tag, "?")
        is_version = tag_code == "i" and size == 1 and data[offset] < 2
        return str(data[offset]) if is_version else tag_code, end
    fields = []
    while offset < end:
        field, offset = _parse_der_element(data, offset, end, depth + 1)
        fields.append(field)
    return f"({''.join(fields)})", end


def _find_openssh_end(data: bytes) -> int:
    """Return the end offset of an OpenSSH private key.

    The format stores the cipher, KDF and KDF options, then the public keys and the private section.
    """

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + _read_uint(data, offset, 4)
        return offset

    offset = skip_strings(len(OPENSSH_MAGIC), 3)
    num_keys = _read_uint(data, offset, 4)
    private_start = skip_strings(offset + 4, num_keys)
    end = skip_strings(private_start, 1)
    if (
        not num_keys
        or end > len(data)
        or end - private_start < 12
        or (end - private_start - 4) % 8
    ):
        raise ValueError("The private part is missing or cut off")
    return end


def _read_uint(data: bytes, offset: int, size: int) -> int:
    if offset + size > len(data):
        raise ValueError("The data end too soon")
    return int.from_bytes(data[offset : offset + size])
