"""Parse numeric strings with currency symbols, units, separators, number words and suffixes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from tablewright.functions.columns import accepts_name, literal_map
from tablewright.functions.text import SPACE, lower_case, anchor_pattern

# Rupee symbols, which are stripped before parsing.
CURRENCY = r"₹|rs\.?"

# Multipliers for magnitude suffixes. The first matching entry takes precedence.
SUFFIX_MULTIPLIERS = {"k": 1e3, "m": 1e6}

# English number words with their values, and the word for the decimal point.
_BELOW_TWENTY = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen "
    "fifteen sixteen seventeen eighteen nineteen"
).split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBER_WORDS = {
    **dict(zip(_BELOW_TWENTY, range(20))),
    **dict(zip(_TENS, range(20, 100, 10))),
    "hundred": 100,
    "thousand": 10**3,
    "million": 10**6,
    "billion": 10**9,
}
DECIMAL_POINT_WORD = "point"

_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)"
_INTEGER_WITH_CURRENCY = anchor_pattern(
    rf"{SPACE}*+(?:{CURRENCY})*+\d(?:\d++|{CURRENCY})*+{SPACE}*+"
)
_NUMBER_WORD_PATTERN = rf"(?=[a-z])(?<![^{SPACE}-])({'|'.join([*NUMBER_WORDS, DECIMAL_POINT_WORD])})(?![^{SPACE}-])"


def _parse_number_words(text: Column) -> Column:
    """Aggregate the number words in a string into a number, from left to right.

    In the accumulator, ``closed`` sums the groups completed by thousand, million or billion,
    ``group`` is the current group (null while empty), and ``decimals`` holds the fractional digits.
    Only "point" maps to null, and any non-digit number word after it invalidates the fraction.
    """

    def make_state(closed: Column, group: Column, decimals: Column) -> Column:
        return struct(
            closed.alias("closed"), group.alias("group"), decimals.alias("decimals")
        )

    def update_state(state: Column, value: Column) -> Column:
        closed = state["closed"]
        group = state["group"]
        decimals = state["decimals"]
        scaled_group = coalesce(group, lit(1.0)) * value
        digit = when(value < 10, value.cast("string")).otherwise("?")
        return (
            when(
                decimals.isNotNull(), make_state(closed, group, concat(decimals, digit))
            )
            .when(
                value < 100, make_state(closed, coalesce(group, zero) + value, decimals)
            )
            .when(value == 100, make_state(closed, scaled_group, decimals))
            .when(value > 100, make_state(closed + scaled_group, null_group, decimals))
            .otherwise(make_state(closed, group, lit("0.")))
        )

    def finalize(state: Column) -> Column:
        fraction = coalesce(state["decimals"].try_cast("double"), zero)
        return state["closed"] + coalesce(state["group"], zero) + fraction

    zero = lit(0.0)
    null_group = lit(None).cast("double")
    word_to_value = literal_map(NUMBER_WORDS, "bigint")
    values = transform(
        regexp_extract_all(text, lit(_NUMBER_WORD_PATTERN)),
        lambda word: word_to_value[word],
    )
    return aggregate(
        values,
        make_state(zero, null_group, lit(None).cast("string")),
        update_state,
        finalize,
    )


def _strip_currency(text: Column) -> Column:
    return regexp_replace(text, CURRENCY, "")


@accepts_name
def has_number_words(text: Column) -> Column:
    """Check whether the text contains an English number word."""
    return _strip_currency(lower_case(text)).rlike(_NUMBER_WORD_PATTERN)


@accepts_name
def parse_words(text: Column) -> Column:
    """Parse English number words, ignoring other text. Return null if there are none."""
    return when(
        has_number_words(text), _parse_number_words(_strip_currency(lower_case(text)))
    )


@accepts_name
def parse_digits(text: Column) -> Column:
    """Parse text as a double after removing everything except digits and dots."""
    digits = regexp_replace(text, r"[^\d.]+", "")
    return when(digits.rlike(anchor_pattern(_DECIMAL)), digits.try_cast("double"))


@accepts_name
def suffix_scale(lowered: Column) -> Column:
    """Return the multiplier for a ``k`` or ``m`` that follows a digit and ends a word, else 1."""
    multipliers = [
        when(lowered.rlike(rf"\d{SPACE}*+{suffix}(?![\p{{L}}\d_])"), multiplier)
        for suffix, multiplier in SUFFIX_MULTIPLIERS.items()
    ]
    return coalesce(*multipliers, lit(1.0))


@accepts_name
def parse_number(text: Column) -> Column:
    """Parse numeric strings leniently: ``₹1,349``, ``48 units``, ``2.5k``, ``five hundred``.

    Characters other than digits and dots are stripped from numerals, so ``-5`` parses as 5 and
    ``10-20`` as 1020. Use :func:`parse_number_strictly` if that is too lenient.
    """
    lowered = lower_case(text)
    cleaned = _strip_currency(lowered)
    return (
        when(text.rlike(anchor_pattern(_DECIMAL)), text.try_cast("double"))
        .when(
            lowered.rlike(_INTEGER_WITH_CURRENCY),
            regexp_replace(text, r"\D+", "").try_cast("double"),
        )
        .when(cleaned.rlike(_NUMBER_WORD_PATTERN), _parse_number_words(cleaned))
        .otherwise(parse_digits(text) * suffix_scale(lowered))
    )


@accepts_name
def parse_numeral(text: Column) -> Column:
    """Parse a single numeral with its sign and suffix. Return null if there are several."""
    cleaned = regexp_replace(lower_case(text), f"{CURRENCY}|,", "")
    numeral = regexp_extract(
        cleaned, anchor_pattern(rf"\D*?(-?(?<!\.){_DECIMAL})(?!\.)\D*+"), 1
    )
    return when(numeral != "", numeral.try_cast("double") * suffix_scale(cleaned))


@accepts_name
def parse_number_strictly(text: Column) -> Column:
    """Parse a numeric string, preserving its sign and returning null for ambiguous input."""
    return when(~text.rlike(r"\d"), parse_words(text)).when(
        ~has_number_words(text), parse_numeral(text)
    )
