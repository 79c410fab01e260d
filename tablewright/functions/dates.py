"""Parse mixed-format date strings.

Each value is matched against the supported formats, rewritten in ISO order and cast once. Trying
each format in turn would raise and catch an exception inside Spark for every failed parse.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substring,
    trunc,
    try_to_timestamp,
    upper,
    when,
)

from tablewright.functions.columns import accepts_name
from tablewright.functions.text import strip, anchor_pattern

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTH_NAMES)

YEAR = r"(?<year>(?!0000)\d{4})"
MONTH = r"(?<month>1[0-2]|0?[1-9])"
DAY = r"(?<day>3[01]|[12]\d|0?[1-9])"
ISO_DATE_REPLACEMENT = "${year}-${month}-${day}"

_YEAR_FIRST = anchor_pattern(rf"{YEAR}([-/]){MONTH}\2{DAY}")
_MONTH_FIRST = anchor_pattern(rf"{MONTH}([-/]){DAY}\2{YEAR}")
_DAY_FIRST = anchor_pattern(rf"{DAY}([-/]){MONTH}\2{YEAR}")
_MONTH_NAME_FIRST = anchor_pattern(
    rf"(?i:{'|'.join(MONTH_NAMES + MONTH_ABBREVIATIONS)}) {DAY} {YEAR}"
)
_WITH_TIME = anchor_pattern(rf"{YEAR}-\d\d-\d\d[ t](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d")


def month_number(text: Column) -> Column:
    """Return the month number for text starting with a lowercase month abbreviation, else 0."""
    months = split(lit(" ".join(MONTH_ABBREVIATIONS)), " ")
    return array_position(months, substring(text, 1, 3))


@accepts_name
def parse_date(
    text: Column, day_first: bool = False, formats: tuple[str, ...] = ()
) -> Column:
    """Parse a date string as ``timestamp_ntz``, returning null if it is invalid or unsupported.

    Supported formats are ``2021-09-24``, ``9-24-2021`` and ``24-9-2021`` (also with slashes),
    ``Sep 24 2021``, ``September 24 2021`` and ISO with a time. Ambiguous numeric dates are parsed
    month first unless ``day_first`` is set. ``formats`` lists fallback Spark datetime patterns,
    tried in order on values that remain unparsed.
    """
    # Only ASCII text can match a format, and plain ``lower`` is locale-independent for ASCII.
    normalized = lower(strip(text))
    preferred, alternate = (
        (_DAY_FIRST, _MONTH_FIRST) if day_first else (_MONTH_FIRST, _DAY_FIRST)
    )
    month_name_replacement = concat(
        lit("${year}-"), month_number(normalized), lit("-${day}")
    )
    iso = (
        when(normalized.rlike(_YEAR_FIRST), replace(normalized, lit("/"), lit("-")))
        .when(
            normalized.rlike(preferred),
            regexp_replace(normalized, preferred, ISO_DATE_REPLACEMENT),
        )
        .when(
            normalized.rlike(alternate),
            regexp_replace(normalized, alternate, ISO_DATE_REPLACEMENT),
        )
        .when(
            strip(text).rlike(_MONTH_NAME_FIRST),
            regexp_replace(normalized, _MONTH_NAME_FIRST, month_name_replacement),
        )
        .when(normalized.rlike(_WITH_TIME), upper(normalized))
    )
    fallbacks = [try_to_timestamp(strip(text), lit(pattern)) for pattern in formats]
    return coalesce(
        *(candidate.try_cast("timestamp_ntz") for candidate in [iso, *fallbacks])
    )


@accepts_name
def is_ambiguous_date(text: Column, separators: str = "-/") -> Column:
    """Check whether day-first and month-first parsing produce two different valid dates."""
    ambiguous_pattern = (
        rf"0?([1-9]|(?<!0)1[0-2])([{separators}])(?!0?\1\2){MONTH}\2{YEAR}"
    )
    return strip(text).rlike(anchor_pattern(ambiguous_pattern))


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


@accepts_name
def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


@accepts_name
def epoch_seconds(moment: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00:00 as an exact decimal."""
    elapsed = moment.cast("timestamp_ntz") - timestamp_ntz_literal(datetime(1970, 1, 1))
    return elapsed.cast("decimal(18,6)")
