"""Detect credentials in text using pattern matching and structural validation.

Three patterns are reported without validation: assignments to names such as ``password``, cloud
access key ids, and long hex strings. Encoded content is reported only after validation: base64 and
hex runs are decoded and must parse as a private key, possibly inside a nested encoding, and a
signed token (JWT) must have a valid header and a signature length that matches its algorithm.
"""

import base64
import json
import math
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tablewright.llm.corpus import map_texts, select_texts, flatten_result
from tablewright.llm.key_formats import find_keys

PATTERN_KINDS = ("assign", "access", "hex")

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""(?ai)(?:{_SECRET_KEYWORDS})["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_MIN_VALUE_LENGTH = 12
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_LOWER_HEX = re.compile("[0-9a-f]{16,}")

# Encoded runs may be line-wrapped, including by escaped newlines in a string literal, where the
# escape letter must not be read as a digit. The spaced variants allow any whitespace as a
# separator, for example where line breaks were replaced with spaces.
_LINE_BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*"
_WHITESPACE = r"(?:\s|\\++[nrt])++"
_BASE64_RUN, _SPACED_BASE64_RUN = (
    re.compile(rf"(?!(?<=\\)[nrt])[A-Za-z0-9+/]{{40,}}(?:{separator}[A-Za-z0-9+/]+)*")
    for separator in (_LINE_BREAK, _WHITESPACE)
)
_HEX_RUN, _SPACED_HEX_RUN = (
    re.compile(rf"[0-9A-Fa-f]{{32,}}(?:{separator}[0-9A-Fa-f]+)*")
    for separator in (_LINE_BREAK, _WHITESPACE)
)
_BASE64_LINE = re.compile(rf"([A-Za-z0-9+/]+)(?:{_WHITESPACE})?")
_PADDING = re.compile("={0,2}")
_JWT = re.compile(r"(?a)(?<![\w-])(e[wy][\w-]{10,})\.[\w-]*\.([\w-]+)")

# Selects the few texts that need a full scan in a single linear pass over each batch.
_PREFILTER_PATTERN = (
    rf"(?i){_SECRET_KEYWORDS}|akia|[0-9a-f]{{16}}|[\w+/]{{40}}|\.[\w-]{{40}}"
)

# Valid signature lengths, in bytes, per JSON Web Signature algorithm (RFC 7518 and 8037).
_SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{scheme}S{bits}": range(128, 1025, 64)
        for scheme in "RP"
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}

_MAX_ENCODING_DEPTH = 3


class Secret(NamedTuple):
    """A detected secret. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``secrets`` detected by :func:`find_secrets` for each row.

    Null and empty texts have no secrets, and long texts are scanned in full. Null and duplicate ids
    pass through, other columns are ignored, and empty input produces empty output.
    """

    def scan(texts: pa.Array) -> list:
        return [
            [find_secrets(text) if text else [] for text in _prefilter_texts(texts)]
        ]

    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return flatten_result(select_texts(docs), map_texts(scan, schema))


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in ``text`` with ``mask``.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """

    def redact(texts: pa.Array) -> list:
        return [[text and _redact_text(text, mask) for text in _prefilter_texts(texts)]]

    return docs.withColumn(
        "text", coalesce(map_texts(redact, "text string")["text"], "text")
    )


def find_secrets(text: str) -> list[Secret]:
    """Return all secrets in ``text``, sorted by start offset.

    Ties follow the order of ``PATTERN_KINDS``, with validated kinds last. Findings of different
    kinds may overlap. The span of an assignment includes its keyword.
    """
    assignments = (
        m for m in _ASSIGNMENT.finditer(text) if len(m[1]) >= _MIN_VALUE_LENGTH
    )
    matches_by_kind = assignments, _ACCESS_KEY.finditer(text), _LOWER_HEX.finditer(text)
    findings = [
        Secret(kind, *m.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind)
        for m in matches
    ]
    return sorted(
        [*findings, *_find_confirmed_secrets(text, _MAX_ENCODING_DEPTH)],
        key=lambda secret: secret.start,
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text that may contain a secret, and None in place of the others."""
    matches = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    for i, is_candidate in enumerate(matches):
        yield texts[i].as_py().decode(errors="replace") if is_candidate else None


def _redact_text(text: str, mask: str) -> str | None:
    parts, last_end = [], 0
    for _, start, end in find_secrets(text):
        if start >= last_end:
            parts += text[last_end:start], mask
        last_end = max(last_end, end)
    return "".join(parts) + text[last_end:] if parts else None


def _find_confirmed_secrets(text: str, remaining_depth: int) -> Iterator[Secret]:
    for token in _JWT.finditer(text):
        if _has_valid_signature_length(*token.groups()):
            yield Secret("signed_token", *token.span())
    findings = [
        *_scan_encoded_runs(
            _SPACED_BASE64_RUN.finditer(text), _from_base64, 6, remaining_depth
        ),
        *_scan_encoded_runs(
            _SPACED_HEX_RUN.finditer(text), _from_hex, 4, remaining_depth
        ),
        *_scan_encoded_files(_BASE64_RUN.finditer(text), _from_base64, remaining_depth),
        *_scan_encoded_files(_HEX_RUN.finditer(text), _from_hex, remaining_depth),
    ]
    last_end = 0
    for secret in sorted(findings, key=lambda secret: (secret.start, -secret.end)):
        if secret.end > last_end:
            last_end = _PADDING.match(text, secret.end).end()
            yield secret._replace(end=last_end)


def _scan_encoded_runs(
    runs: Iterator[re.Match],
    decode: Callable[[str], bytes],
    bits_per_digit: int,
    remaining_depth: int,
) -> Iterator[Secret]:
    """Decode and scan each run at every alignment, since a secret may start at any digit."""
    for run in runs:
        lines = list(_BASE64_LINE.finditer(run.string, *run.span()))
        digits = "".join(line[1] for line in lines)
        line_offsets = [0, *accumulate(len(line[1]) for line in lines)]
        for shift in range(math.lcm(8, bits_per_digit) // bits_per_digit):
            data = decode(digits[shift:])
            for kind, start, end in (
                *find_keys(data),
                *_scan_nested_encodings(data, remaining_depth),
            ):
                first = _digit_to_text_offset(
                    shift + 8 * start // bits_per_digit, lines, line_offsets
                )
                last = _digit_to_text_offset(
                    shift + (8 * end - 1) // bits_per_digit, lines, line_offsets
                )
                yield Secret(kind, first, last + 1)


def _digit_to_text_offset(
    digit_idx: int, lines: list[re.Match], line_offsets: list[int]
) -> int:
    """Map a digit index in a run to its text offset, given the number of digits before each line."""
    line_idx = bisect_right(line_offsets, digit_idx) - 1
    return lines[line_idx].start() + digit_idx - line_offsets[line_idx]


def _scan_encoded_files(
    runs: Iterator[re.Match], decode: Callable[[str], bytes], remaining_depth: int
) -> Iterator[Secret]:
    """Report an entire run as a secret if its decoded text contains one."""
    for run in runs:
        data = decode("".join(_BASE64_LINE.findall(run[0])))
        if nested_secret := next(_scan_nested_encodings(data, remaining_depth), None):
            yield Secret(nested_secret.kind, *run.span())


def _scan_nested_encodings(data: bytes, remaining_depth: int) -> Iterator[Secret]:
    if remaining_depth > 1:
        yield from _find_confirmed_secrets(data.decode("latin-1"), remaining_depth - 1)


def _has_valid_signature_length(header: str, signature: str) -> bool:
    try:
        valid_lengths = _SIGNATURE_BYTES[json.loads(_from_base64(header))["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return len(_from_base64(signature)) in valid_lengths


def _from_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a trailing digit that forms no byte."""
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def _from_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])
