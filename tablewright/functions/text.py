"""Normalize manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, collate, length, lit, lower, octet_length, when

from tablewright.functions.columns import accepts_name

# Characters with the Unicode White_Space property, and a regex matching any one of them.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Placeholder strings treated as null after trimming and lowercasing.
NULL_WORDS = ("none", "nan", "", "null")


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire value; ``$`` would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


@accepts_name
def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs, newlines and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


@accepts_name
def lower_case(text: Column) -> Column:
    """Lowercase text using locale-independent Unicode rules.

    Plain ``lower`` is several times faster, but depends on the JVM locale for non-ASCII text.
    """
    unicode_lower = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        unicode_lower
    )


@accepts_name
def fold(text: Column) -> Column:
    """Trim and lowercase text."""
    return strip(lower_case(text))


@accepts_name
def tidy(text: Column) -> Column:
    """Trim, lowercase and convert placeholders to null, preserving inner spaces and accents."""
    normalized = fold(text)
    # Referencing the value twice in the condition makes Spark evaluate it once for all three uses.
    return when(normalized.isNotNull() & ~normalized.isin(*NULL_WORDS), normalized)
