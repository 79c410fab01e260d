"""Heuristic parsing of formats not supported by :func:`~tablewright.functions.dates.parse_date`.

Each value is tokenized into the words and numbers of its date. The tokens are then matched against
patterns to identify the year, month and day.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from tablewright.functions.columns import accepts_name, let
from tablewright.functions.dates import (
    DAY,
    ISO_DATE_REPLACEMENT,
    MONTH,
    MONTH_ABBREVIATIONS,
    MONTH_NAMES,
    YEAR,
    month_number,
)
from tablewright.functions.text import SPACE, fold, anchor_pattern

# Two-digit years 69-99 map to the 1900s and 00-68 to the 2000s, as in POSIX.
_YEARS_OF_THE_1900S = r"69|[7-9]\d"

_TIME = (
    r"(?:(?<=\d)t|\b)(\d\d?):(\d\d)(?::(\d\d(?:\.\d+)?))?"
    r"(?: ?([ap])\.?m\b\.?)?(?: ?(?:z|utc|gmt)\b)?(?: ?[+-]\d\d:?\d\d\z)?"
)
_WEEKDAY = r"(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_FILLER = rf"(?<=\d)(?:st|nd|rd|th)\b|\b(?:{_WEEKDAY}|the|of|at|on)\b"
_SEPARATOR = rf"[{SPACE}.,/'_-]+|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)"

_MONTH_NAME = rf"(?:{'|'.join(MONTH_NAMES + MONTH_ABBREVIATIONS)}|sept)"
_ANY_YEAR = r"(?<year>(?!0000)\d{4}|\d\d)"
_MONTH_NAME_FORMATS = (
    f"{_MONTH_NAME} {DAY} {_ANY_YEAR}",
    f"{DAY} {_MONTH_NAME} {_ANY_YEAR}",
    f"{YEAR} {_MONTH_NAME} {DAY}",
)
_YEAR_FIRST = f"{YEAR} {MONTH} {DAY}"
_MONTH_FIRST = f"{MONTH} {DAY} {_ANY_YEAR}"
_DAY_FIRST = f"{DAY} {MONTH} {_ANY_YEAR}"

# Dates without separators, which are split into components before format matching.
_COMPACT_FORMATS = (
    r"((?:19|20)\d\d)(0[1-9]|1[0-2])(\d\d)",
    r"(\d\d)(\d\d)((?:19|20)\d\d)",
)


@accepts_name
def date_tokens(text: Column) -> Column:
    """Extract space-separated date tokens: ``Fri, 3rd of May '19`` becomes ``3 may 19``."""
    date_text = regexp_replace(fold(text), f"{_TIME}|{_FILLER}", " ")
    tokens = trim(regexp_replace(date_text, _SEPARATOR, " "))
    for pattern in _COMPACT_FORMATS:
        tokens = regexp_replace(tokens, anchor_pattern(pattern), "$1 $2 $3")
    return tokens


@accepts_name
def time_of_day(text: Column) -> Column:
    """Extract the time as ``H:mm:ss``, defaulting to midnight. Time zones are ignored."""
    normalized = fold(text)
    hour, minute, second, am_pm = (
        regexp_extract(normalized, _TIME, group) for group in (1, 2, 3, 4)
    )
    hour_int = hour.try_cast("int")
    pm_offset = when(am_pm == "p", 12).otherwise(0)
    hour_24 = when(am_pm == "", hour_int).when(
        hour_int <= 12, hour_int % 12 + pm_offset
    )
    seconds = when(second == "", "00").otherwise(second)
    time_text = concat(hour_24, lit(":"), minute, lit(":"), seconds)
    return when(normalized.rlike(_TIME), time_text).otherwise("0:00:00")


@accepts_name
def fits_day_first(tokens: Column) -> Column:
    """Check whether :func:`date_tokens` output matches the numeric day-month-year format."""
    return tokens.rlike(anchor_pattern(_DAY_FIRST))


@accepts_name
def fits_month_first(tokens: Column) -> Column:
    """Check whether :func:`date_tokens` output matches the numeric month-day-year format."""
    return tokens.rlike(anchor_pattern(_MONTH_FIRST))


@accepts_name
def guess_day(tokens: Column, day_first: bool = False) -> Column:
    """Parse :func:`date_tokens` output as a date, or null. ``day_first`` resolves ambiguity."""
    numeric_patterns = (
        (_DAY_FIRST, _MONTH_FIRST) if day_first else (_MONTH_FIRST, _DAY_FIRST)
    )
    month = month_number(regexp_extract(tokens, "[a-z]+", 0))
    month_name_replacement = concat(lit("${year}-"), month, lit("-${day}"))
    replacements = dict.fromkeys((_YEAR_FIRST, *numeric_patterns), ISO_DATE_REPLACEMENT)
    replacements.update(dict.fromkeys(_MONTH_NAME_FORMATS, month_name_replacement))
    iso = coalesce(
        *(
            when(
                tokens.rlike(anchor_pattern(pattern)),
                regexp_replace(tokens, anchor_pattern(pattern), replacement),
            )
            for pattern, replacement in replacements.items()
        )
    )
    century = when(iso.rlike(rf"\A(?:{_YEARS_OF_THE_1900S})-"), "19").when(
        iso.rlike(r"\A\d\d-"), "20"
    )
    return concat(century.otherwise(""), iso).try_cast("date")


@accepts_name
def date_separator(text: Column) -> Column:
    """Extract the first separator after a digit, used to distinguish date format conventions."""
    return regexp_extract(text, r"\d([^\d:t])", 1)


def infer_timestamp(
    tokens: Column | str, time: Column | str, day_first: Column
) -> Column:
    """Combine :func:`date_tokens` and :func:`time_of_day` output as ``timestamp_ntz``, or null."""
    parsed_date = when(day_first, guess_day(tokens, True)).otherwise(guess_day(tokens))
    return concat(parsed_date, lit(" "), time).try_cast("timestamp_ntz")


@accepts_name
def guess_date(text: Column, day_first_separators: tuple[str, ...] = ()) -> Column:
    """Infer a timestamp from text, parsing ambiguous dates day first for the given separators."""
    day_first = date_separator(text).isin(list(day_first_separators))
    return let(
        date_tokens(text),
        lambda tokens: infer_timestamp(tokens, time_of_day(text), day_first),
    )
