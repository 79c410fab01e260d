"""Fuzz the parsers against their reference SQL. All input text is randomly generated."""

import random

import pytest

from tablewright.plans import parsing
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.tables import write_tables

NUMBER_TOKENS = (
    "0|1|25|007|.|.|,|-|-| | |\xa0|\n|₹|rs|Rs.|r|s|k|M|é|_|e|٣|"
    "zero|one|twenty|hundred|thousand|Million|point|and"
).split("|")
DAY_AND_MONTH_TOKENS = "0 1 01 2 02 9 12 13 28 29 30 31 32 001".split()
YEAR_TOKENS = "2020 2021 1900 0000 0001 9999 21 20210".split()
MONTH_NAME_TOKENS = "Jan FEB february May Sept sep Decem".split()
DATE_SUFFIXES = ["", "", "", "\n", " 23:59:59", "T00:00:00", " 24:00:00", " 10:00"]


@pytest.fixture(scope="module")
def noisy_dir(tmp_path_factory):
    rng = random.Random(8)

    def fuzz_number():
        return "".join(rng.choices(NUMBER_TOKENS, k=rng.randint(1, 6)))

    def fuzz_date():
        (first, second), year = rng.choices(DAY_AND_MONTH_TOKENS, k=2), rng.choice(
            YEAR_TOKENS
        )
        month = rng.choice(MONTH_NAME_TOKENS)
        parts = rng.choice(
            [(year, first, second), (first, second, year), (month, first, year)]
        )
        return rng.choice("-/ .").join(parts) + rng.choice(DATE_SUFFIXES)

    products = [
        (key, None, None, fuzz_number(), fuzz_number(), fuzz_date())
        for key in range(8000)
    ]
    return write_tables(tmp_path_factory.mktemp("noisy"), products=products)


@pytest.mark.parametrize(
    "job",
    [
        parsing.clean_numbers,
        parsing.parse_number_words,
        parsing.lossy_numbers,
        parsing.parse_mixed_dates,
        parsing.ambiguous_dates,
    ],
)
def test_parser_matches_reference_sql_on_random_text(spark, noisy_dir, job):
    assert_matches_sql(job(spark, noisy_dir), get_reference_sql(job), noisy_dir)
