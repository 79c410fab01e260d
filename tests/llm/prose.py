"""Synthetic text generators and edge-case rows that every operator must handle."""

import hashlib
import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne ru sa ti vo pé zü dor fen gal hum".split()

# Column names that the operators use internally.
_CLASHING_NAMES = """
    row result new score kept node cell tree count tokens pivot block leads partner doc twin origin
    weight start size anchor digest spans key n shard piece toxic hit_words item_ids calls position
    problems message place id kind n_words secrets ids listed_doc_id _listed_doc_id stretch
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share almost no shingles."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank, non-Latin and very long text, and duplicate rows and IDs."""
    return [
        (-(2**63), None),
        (-1, ""),
        (0, " \t\r\n\x0b\x0c"),
        (1, "one"),
        (2, "Привет мир 你好 😀 İ\x00nul"),
        (3, generate_text(3, 200_000)),
        (4, "x" * 30_000),
        (5, generate_text(5, 120)),
        (5, generate_text(5, 120)),
        (6, generate_text(6, 120)),
        (6, generate_text(7, 120)),
        (None, generate_text(8, 120)),
        (None, None),
        (2**63 - 1, generate_text(9, 120)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {c: lit("extra") for c in _CLASHING_NAMES if c not in df.columns}
    )


def unordered(rows) -> list[tuple]:
    """Return rows as sorted tuples for null-safe, order-insensitive comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def sha256(data: bytes | str) -> str:
    """Return the SHA-256 hex digest, matching the format used in the reports."""
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
