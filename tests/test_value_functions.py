"""Tests for scalar parsing and cleaning functions. All malformed input is synthetic."""

import re
import sys
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.functions import numbers
from tablewright.functions.dates import epoch_seconds, is_ambiguous_date, parse_date
from tablewright.functions.ids import parse_id
from tablewright.functions.money import RoundingMode
from tablewright.functions.tenure import completed_years, tenure_tier
from tablewright.functions.text import WHITE_SPACE, tidy
from tablewright.operators.means import compute_amount_statistics

batch_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


@pytest.fixture
def check(evaluate):
    def assert_cases(function, cases, value_type="string"):
        assert dict(zip(cases, evaluate(function, list(cases), value_type))) == cases

    return assert_cases


def test_white_space_covers_all_unicode_whitespace():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()}
    assert set(WHITE_SPACE) == spaces - separators


def test_tidy_trims_lowercases_and_normalizes_nulls(check):
    cases = {
        " Old  Town\t": "old  town",
        f"{WHITE_SPACE}ÉЖ{WHITE_SPACE}": "éж",
        "N/A": "n/a",
        "null value": "null value",
        "\u200bx": "\u200bx",
    }
    check(tidy, cases | dict.fromkeys([None, "", "\r\n", " None ", "NaN", "NULL"]))


def test_parses_supported_date_formats(check):
    same_day = [
        "2021-09-24",
        "2021/9/24",
        "9-24-2021",
        "24/09/2021",
        " SEP 24 2021\xa0",
    ]
    cases = {
        **dict.fromkeys([*same_day, "september 24 2021"], datetime(2021, 9, 24)),
        "04-09-2021": datetime(2021, 4, 9),
        "29-02-2020": datetime(2020, 2, 29),
        "2021-03-14t02:30:00": datetime(2021, 3, 14, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
    }
    check(parse_date, cases)


def test_invalid_or_unsupported_dates_parse_to_null(check):
    invalid = [
        "2021-02-30",
        "29-02-2021",
        "13-13-2021",
        "0000-01-01",
        "2021-09-24 24:00:00",
    ]
    unknown = [
        "2021-09/24",
        "24.09.2021",
        "Sept 24 2021",
        "Sep  24 2021",
        "21-09-24",
        "2021",
    ]
    check(
        parse_date,
        dict.fromkeys([*invalid, *unknown, "2021-9-4 10:00:00", "now", "", None]),
    )


def test_parse_date_supports_day_first_and_custom_formats(check):
    cases = {
        "04-09-2021": datetime(2021, 9, 4),
        "9/24/2021": datetime(2021, 9, 24),
        "24.09.2021": datetime(2021, 9, 24),
    }
    check(partial(parse_date, day_first=True, formats=("d.M.yyyy",)), cases)


def test_date_is_ambiguous_iff_month_first_and_day_first_differ(evaluate):
    parts = ["0", "1", "01", "2", "10", "11", "12", "012", "13"]
    texts = [
        f"{a}-{b}{year}"
        for a in parts
        for b in parts
        for year in ("-2021", "/2021", "-0000")
    ]
    parse_day_first = partial(parse_date, day_first=True)
    parsed_pairs = zip(evaluate(parse_date, texts), evaluate(parse_day_first, texts))
    assert evaluate(is_ambiguous_date, texts) == [
        mdy != dmy for mdy, dmy in parsed_pairs
    ]


def test_epoch_seconds_ignores_session_time_zone(check):
    cases = {
        datetime(2021, 3, 14, 2, 30): 1615689000,
        datetime(1969, 12, 31, 23, 59, 59, 500000): -0.5,
    }
    check(epoch_seconds, cases, "timestamp_ntz")


def test_parses_noisy_numbers(check):
    formatted = {
        "₹1000": 1000,
        "100rs": 100,
        " Rs.70\n": 70,
        "8,000": 8000,
        "500.00": 500,
        "25pcs": 25,
    }
    suffixes = {
        "1.5k": 1500,
        "3 K": 3000,
        "2.5m": 2.5e6,
        "5kg": 5,
        "5kж": 5,
        "1m 2k": 12000,
    }
    lossy = {"-5": 5, "1e3": 13, "10-20": 1020, "rs.1,200": 0.12, "rs. 70": 0.7}
    invalid = dict.fromkeys(["1.2.3", "...", "₹", "n/a", "nan", "inf", "٣", "", None])
    check(
        numbers.parse_number,
        formatted | suffixes | lossy | invalid | {"Rs.twenty two": 22},
    )


def test_parses_number_words(check):
    cases = {
        "Three hundred and forty-one": 341,
        "two million five hundred thousand\xa0six": 2_500_006,
        "hundred thousand": 100_000,
        "zero hundred": 0,
        "4 thousand": 1000,
        "six point two five": 6.25,
        "six point twenty": 6,
        "one point five point five": 1,
        "point": 0,
    }
    check(numbers.parse_words, cases | dict.fromkeys(["someone", "ten,", "12", None]))


def _number_to_words(number: int) -> str:
    words = {value: word for word, value in numbers.NUMBER_WORDS.items()}
    unit = max(value for value in words if value <= number)
    if number < 100:
        return (
            words[unit] if unit == number else f"{words[unit]}-{words[number - unit]}"
        )
    count, rest = divmod(number, unit)
    return f"{_number_to_words(count)} {words[unit]}" + (
        f" and {_number_to_words(rest)}" if rest else ""
    )


@batch_settings
@given(st.lists(st.integers(0, 10**12 - 1), min_size=60, max_size=100))
def test_number_words_round_trip(evaluate, values):
    assert (
        evaluate(numbers.parse_number, [_number_to_words(value) for value in values])
        == values
    )


def test_strict_number_parsing(check):
    cases = {
        "-5": -5,
        "rs.1,200": 1200,
        "-₹2.5k": -2500,
        "34000/-": 34000,
        "7 pcs.": 7,
        "ten": 10,
    }
    ambiguous = dict.fromkeys(
        ["10-20", "1e3", "1.2.3", "..5", "5..", "4 thousand", "n/a", None]
    )
    check(numbers.parse_number_strictly, cases | ambiguous)


def test_parses_long_input_without_truncation(check):
    check(numbers.parse_number, {" rs" * 20_000 + "5k": 5000, "one " * 20_000: 20_000})


def test_parse_id_accepts_only_exact_int64_values(check):
    variants = dict.fromkeys(
        ["007", "7.0", "7.", "+7", "0.7E1", "\t7\xa0", "7." + "0" * 60], 7
    )
    limits = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "9.007199254740993e15": 2**53 + 1,
    }
    fractions = ["7.5", "7." + "0" * 60 + "1", "1e-30", "1e-999999999"]
    invalid = [
        *"x7 7d 1,200 inf nan . e5 7..0 1e999999999".split(),
        str(2**63),
        "",
        None,
    ]
    edge_cases = {"-7": -7, "0e999999999": 0, "0." + "0" * 49 + "7e50": 7}
    check(parse_id, variants | limits | edge_cases | dict.fromkeys(fractions + invalid))


@batch_settings
@given(st.randoms(use_true_random=True))
def test_parse_id_matches_exact_arithmetic(evaluate, rng):
    def parse_exact(text):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text):
            return None
        number = Fraction(Decimal(text))
        return (
            int(number)
            if number.denominator == 1 and -(2**63) <= number < 2**63
            else None
        )

    def generate_digits():
        return "".join(rng.choices("0000019", k=rng.choice([0, 1, 2, 3, 18, 19, 20])))

    texts = [
        rng.choice(["", "-", "+"])
        + generate_digits()
        + rng.choice(["", ".", "." + generate_digits()])
        + rng.choice(["", f"e{rng.randint(-22, 22)}"])
        for _ in range(500)
    ]
    assert evaluate(parse_id, texts) == [parse_exact(text) for text in texts]


def test_completed_years(check):
    cases = {
        datetime(2020, 2, 28): 3,
        datetime(2020, 2, 28, 0, 0, 1): 2,
        datetime(2020, 2, 29): 2,
        datetime(2024, 2, 27): 0,
        datetime(2025, 2, 28): -2,
        None: None,
    }
    check(partial(completed_years, as_of=datetime(2023, 2, 28)), cases, "timestamp_ntz")


def test_tenure_tiers(check):
    tiers = {-1: "Bronze", 2: "Bronze", 3: "Silver", 5: "Silver", 6: "Gold"}
    check(tenure_tier, tiers | {None: "Gold"}, "int")
    check(partial(tenure_tier, null_tier=None), tiers | {None: None}, "int")


def test_rounding_modes_differ_only_on_ties(evaluate):
    amounts = [Decimal(text) for text in ("1.005", "1.015", "-1.005", "1.006")]
    half_away, half_even = (
        [str(rounded) for rounded in evaluate(mode.apply, amounts, "decimal(9,3)")]
        for mode in (RoundingMode.HALF_AWAY_FROM_ZERO, RoundingMode.HALF_TO_EVEN)
    )
    assert half_away == ["1.01", "1.02", "-1.01", "1.01"]
    assert half_even == ["1.00", "1.02", "-1.00", "1.01"]


def test_mean_just_below_half_cent_avoids_double_rounding(spark):
    pay_df = spark.range(20_001).selectExpr(
        "CAST(IF(id < 10000, 0.01, 0) AS decimal(10,2)) AS pay"
    )
    assert compute_amount_statistics(pay_df, "pay").first().avg_pay == 0
