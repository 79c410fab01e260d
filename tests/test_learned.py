"""Test ML imputation on held-out rows, and date inference and record linkage against ground truth.

All people and malformed dates generated here are synthetic.
"""

import math
import random
import statistics
import string
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tablewright.operators.date_guessing import guess_dates
from tablewright.plans import learned, parsing
from tablewright.sources.catalog import PRODUCTS
from tablewright.sources.files import read_table
from tests.comparison import assert_same_rows
from tests.tables import write_tables


def test_category_imputation_outperforms_majority_class_baseline(
    spark, larger_dir, tmp_path
):
    products = learned.learned_category_fill(spark, larger_dir, str(tmp_path)).collect()
    test_rows = [row for row in products if row.held_out]
    train_counts = Counter(
        row.category for row in products if row.category and not row.held_out
    )
    assert 0.15 < len(test_rows) / (len(test_rows) + train_counts.total()) < 0.25
    assert {row.predicted_category for row in products} <= set(train_counts)
    accuracy = statistics.mean(
        row.category == row.predicted_category for row in test_rows
    )
    baseline = statistics.mean(
        row.category == max(train_counts, key=train_counts.get) for row in test_rows
    )
    assert accuracy > 0.85 > baseline
    metrics = spark.read.parquet(str(tmp_path / "evaluation")).first()
    assert tuple(metrics) == pytest.approx((len(test_rows), accuracy, baseline))

    imputed = {
        row.product_id: row.predicted_category
        for row in products
        if row.category is None
    }
    input_rows = read_table(spark, larger_dir, PRODUCTS).collect()
    output_rows = read_table(spark, str(tmp_path), PRODUCTS).collect()
    assert set(map(tuple, output_rows)) == {
        (key, name, imputed.get(key, category), *rest)
        for key, name, category, *rest in input_rows
    }


def test_held_out_categories_do_not_leak_into_training(spark, tmp_path):
    products = [(key, f"item{key}", f"kind {key}") for key in range(60)] + [(60,)]
    data_dir = write_tables(tmp_path, products=products)
    actual = learned.learned_category_fill(spark, data_dir).collect()
    train_categories = {row.category for row in actual if not row.held_out} - {None}
    assert 0 < len(train_categories) < 60
    assert len(actual) == 61
    assert {row.predicted_category for row in actual} == train_categories


def test_salary_imputation_outperforms_median_baseline(spark, larger_dir, tmp_path):
    staff = learned.learned_salary_fill(spark, larger_dir, str(tmp_path)).collect()
    test_rows = [row for row in staff if row.held_out]
    train_salaries = [
        float(row.salary)
        for row in staff
        if row.salary is not None and not row.held_out
    ]
    assert 0.15 < len(test_rows) / (len(test_rows) + len(train_salaries)) < 0.25
    median = statistics.median(train_salaries)
    mae = statistics.fmean(
        abs(row.predicted_salary - float(row.salary)) for row in test_rows
    )
    baseline_mae = statistics.fmean(
        abs(median - float(row.salary)) for row in test_rows
    )
    assert mae < 0.6 * baseline_mae
    metrics = spark.read.parquet(str(tmp_path / "evaluation")).first()
    assert tuple(metrics) == pytest.approx((len(test_rows), mae, baseline_mae))

    output_rows = spark.read.parquet(str(tmp_path / "employees.parquet")).collect()
    expected = {
        key: pred if salary is None else float(salary) for key, salary, _, pred in staff
    }
    assert {r.emp_id: float(r.salary) for r in output_rows} == pytest.approx(
        expected, abs=0.005
    )


def test_salary_predictions_are_valid_and_deterministic_on_edge_cases(
    spark, awkward_dir
):
    first_df, second_df = (
        learned.learned_salary_fill(spark, awkward_dir) for _ in range(2)
    )
    assert all(0 <= row.predicted_salary < math.inf for row in first_df.collect())
    assert_same_rows(first_df, second_df)


@pytest.mark.parametrize(
    ("salary", "expected"), [(None, None), (Decimal(0), 0), (Decimal(7), 7)]
)
def test_salary_imputation_with_constant_or_null_labels(
    spark, tmp_path, salary, expected
):
    staff = [
        (key, "Ada", "a@staff.example", None, None, key, salary) for key in range(20)
    ]
    actual = learned.learned_salary_fill(
        spark, write_tables(tmp_path, employees=staff)
    ).collect()
    assert [row.predicted_salary for row in actual] == [pytest.approx(expected)] * 20


@pytest.mark.parametrize(
    "job",
    [
        learned.learned_category_fill,
        learned.learned_customer_matching,
        parsing.guess_free_form_dates,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_matching_links_duplicates_but_not_distinct_customers_with_same_name(
    spark, tmp_path
):
    rng = random.Random(11)

    def random_city_and_date():
        day = date(rng.randint(2010, 2024), rng.randint(1, 12), rng.randint(1, 12))
        return (
            f"{rng.choice(string.ascii_lowercase) * 5}{rng.choice(['port', 'wick'])}",
            day,
        )

    names = ("".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(800))
    people = [(name, *random_city_and_date()) for name in names]
    mutations = [
        lambda name, city, day: (name.upper(), city, day),
        lambda name, city, day: (name[:4] + name[5:], city, day),
        lambda name, city, day: (name, random_city_and_date()[0], day),
        lambda name, city, day: (name, None, date(day.year, day.day, day.month)),
    ]
    duplicates = [mutations[n % 4](*person) for n, person in enumerate(people[:200])]
    same_name_guests = [("counter guest", *random_city_and_date()) for _ in range(150)]
    records = enumerate([*people, *duplicates, *same_name_guests])
    customers = [
        (key, name, city, day.isoformat()) for key, (name, city, day) in records
    ]

    pairs_df = learned.learned_customer_matching(
        spark, write_tables(tmp_path, customers=customers)
    )
    actual = {
        (r.customer_id, r.matched_id)
        for r in pairs_df.collect()
        if r.match_probability > 0.5
    }
    expected = {(800 + n, n) for n in range(200)}
    assert len(actual & expected) >= 0.98 * max(len(expected), len(actual))


def test_parses_free_form_dates(frame):
    day = datetime(2021, 9, 24)
    date_strings = (
        "24.09.2021|2021.09.24|20210924|24092021|24 Sep 2021|24-SEP-21|24Sep2021|Sept. 24, 2021|"
        "Friday, the 24th of September '21|9/24/21|2021 sep 24"
    )
    cases = {
        **dict.fromkeys(date_strings.split("|"), day),
        "August 1st, 1999": datetime(1999, 8, 1),
        "1 aug 99": datetime(1999, 8, 1),
        "Sep 24, 2021 at 12:05 am": day.replace(minute=5),
        "24.09.2021 3:05PM": day.replace(hour=15, minute=5),
        "2021-09-24T10:00:00.25+02:00": day.replace(hour=10, microsecond=250_000),
        **dict.fromkeys(
            ["30.02.2021", "2021-09-24 25:10:00", "May 2021", "12345", "tbd", None]
        ),
    }
    inferred_df = guess_dates(frame(list(cases), "text string"), "text")
    assert {row.text: row.guessed for row in inferred_df.collect()} == cases


def test_day_month_order_is_inferred_per_source_and_separator(frame):
    cases = [
        ("a", "24.09.2021"),
        ("a", "03.04.2021"),
        ("a", "03 04 2021"),
        ("b", "03.04.2021"),
    ]
    rows = guess_dates(
        frame(cases, "source string, text string"), "text", ["source"]
    ).collect()
    actual = {(row.source, row.text): (row.guessed.month, row.basis) for row in rows}
    assert [actual[case] for case in cases] == [
        (9, "only reading"),
        (4, "day first"),
        (3, "month first"),
        (3, "month first"),
    ]


def test_date_inference_preserves_known_format_results_and_parses_more(
    spark, larger_dir
):
    df = parsing.guess_free_form_dates(spark, larger_dir).filter(
        "table_name != 'order_sheets'"
    )
    baseline_df = parsing.parse_mixed_dates(spark, larger_dir)
    assert df.count() == baseline_df.count()
    parsed_df = baseline_df.filter("parsed IS NOT NULL")
    assert_same_rows(
        df.filter("basis = 'known layout'").select(baseline_df.columns), parsed_df
    )
    assert df.filter("parsed IS NOT NULL").count() > parsed_df.count()
