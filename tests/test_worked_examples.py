"""Job tests with hand-calculated expected results. All test data is synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tablewright.jobs import JOBS
from tests.tables import write_tables

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write the sample tables and return their directory.

    Includes five complete orders, one without a customer, and two departments with the same name.
    """
    salaries = [(1, "10.00"), (2, "10.05"), (2, None), (9, "500")]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        customers=[
            (1, " Ada ", "Orva", "2020-01-05"),
            (2, "Bo", "ORVA", "soon"),
            (3, "NULL"),
        ],
        products=[
            (10, "Oak-Box", "Toys", "₹10", "5 units", "Sep 4 2021"),
            (11, "oak box", "toys", "thirty", None, "2021-09-05"),
            (12, "Kite", "Toys", "n/a", "2", None),
            (13, "Rake", None, None, "nan", None),
            (14, "Hoe", "Garden", "1k", "1", None),
        ],
        shop_orders=[
            (1, 1, 10, 2, date(2024, 1, 10)),
            (2, 1, 11, 1, date(2024, 1, 20)),
            (3, 2, 10, None, date(2024, 2, 1)),
            (4, 1, 12, 4, date(2024, 2, 2)),
            (5, 3, 10, 3, None),
            (6, None, 10, 7, date(2024, 2, 3)),
        ],
        departments=[(1, "Sales"), (2, "Sales")],
        employees=[
            (
                key,
                "Cy",
                f"Cy{key}@staff.example",
                None,
                30,
                dep_id,
                salary and Decimal(salary),
            )
            for key, (dep_id, salary) in enumerate(salaries)
        ],
        employee_intake=[
            (key, 1, datetime(2024, 12, 1), [], None, "Cy", f"{name}@staff.example")
            for key, name in enumerate(["cy0", "cy0", "Cy1", "Él", "éL"])
        ],
    )


@pytest.fixture
def result(spark, shop):
    """Return a helper that runs a job and collects the selected columns as sorted tuples."""

    def run_job(name, columns="*", data_dir=shop, **options):
        rows = JOBS[name](spark, data_dir, **options).select(*columns.split()).collect()
        return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])

    return run_job


def test_order_details(result):
    assert result("order_details", "order_id name product_name price")[3:] == [
        (4, " Ada ", "Kite", "n/a"),
        (5, "NULL", "Oak-Box", "₹10"),
        (6, None, "Oak-Box", "₹10"),
    ]


def test_preview_cleaning_result(result):
    assert result("preview_cleaning_result", "dataset order_id name order_date")[
        3:
    ] == [
        ("clean_data", 4, "ada", datetime(2024, 2, 2)),
        ("clean_data", 5, "missing", datetime(2024, 2, 2)),
        ("incomplete", 6, None, datetime(2024, 2, 3)),
    ]


def test_missing_by_month(result):
    assert [row for row in result("missing_by_month") if row[3]] == [
        (JAN, "stock", 2, 1, 50),
        *(
            (FEB, name, 2, 1, 50)
            for name in ("added_date", "price", "quantity", "signup_date")
        ),
        *((None, name, 1, 1, 100) for name in ("city", "name", "signup_date")),
    ]


def test_describe_clean_orders(result):
    rows = result(
        "describe_clean_orders", "column_name stage value_count mean std q1 median q3"
    )
    assert rows[:4] == [
        ("price", "after", 5, 14, pytest.approx(math.sqrt(80)), 10, 10, 10),
        ("price", "before", 4, 15, 10, 10, 10, 15),
        ("quantity", "after", 5, 2.5, pytest.approx(math.sqrt(5 / 4)), 2, 2.5, 3),
        (
            "quantity",
            "before",
            4,
            2.5,
            pytest.approx(math.sqrt(5 / 3)),
            1.75,
            2.5,
            3.25,
        ),
    ]


def test_fill_effect_on_revenue(result):
    assert result("fill_effect_on_revenue") == [
        ("toys", 5, 2, 20 + 30 + 30, 2.5 * 10 + 4 * 10)
    ]


def test_cleaning_loss_report(result):
    losses = {row[1]: row[2:] for row in result("cleaning_loss_report")}
    assert [losses[name] for name in ("name", "signup_date", "price", "stock")] == [
        (0, 1, 0, 2),
        (1, 0, 1, 1),
        (1, 0, 1, 3),
        (1, 1, 0, 3),
    ]


def test_fill_price_by_category(result):
    assert result("fill_price_by_category")[2:] == [
        (12, "toys", 20, "category"),
        (13, None, 30, "overall"),
        (14, "garden", 1000, "given"),
    ]


def test_prices_at_exactly_three_stddevs_are_not_outliers(result, tmp_path, any_size):
    prices = {f"limit{n}": [n, *[10 * n] * 17, 100 * n] for n in range(1, 37)}
    prices["beyond"] = [*[100] * 20, 200, 10**6]
    products = [
        (category, str(price))
        for category, values in prices.items()
        for price in values
    ]
    data_dir = write_tables(
        tmp_path, products=[(n, "x", *row) for n, row in enumerate(products)]
    )
    rows = result("price_outlier_clipping", "removed_in_round price", data_dir)
    assert [row for row in rows if row[0]] == [(1, 10**6), (2, 200)]


def test_detects_case_insensitive_duplicate_emails(result):
    expected = [("cy0@staff.example", 2, 1, 2), ("él@staff.example", 2, 0, 2)]
    assert result("check_email_case_clashes") == expected


def test_product_variants(result):
    assert result("product_variants") == [
        ("hoe", 14, 1, 1, 1000, 1000, 0),
        ("kite", 12, 1, 1, None, None, 4),
        ("oakbox", 10, 2, 2, 10, 30, 13),
        ("rake", 13, 1, 1, None, None, 0),
    ]


def test_top_products_per_month(result):
    assert result("top_products_per_month") == [
        (JAN, 10, "oak-box", 2, 0, 1),
        (JAN, 11, "oak box", 1, 0, 2),
        (FEB, 10, "oak-box", 7, 2, 1),
        (FEB, 12, "kite", 4, 0, 2),
    ]


def test_customer_loyalty_ranking(result):
    assert result("customer_loyalty_ranking") == [
        (1, "orva", 3, 2, 50, 25, 1),
        (2, "orva", 1, 1, 0, 25, 2),
        (3, None, 1, 0, 30, None, 2),
    ]


def test_high_quantity_orders(result, tmp_path):
    orders = [
        (product, n)
        for product, max_qty in ((1, 7), (2, 8))
        for n in (1, 2, 3, 4, max_qty)
    ]
    data_dir = write_tables(
        tmp_path, shop_orders=[(n, 1, *row) for n, row in enumerate(orders)]
    )
    assert result("high_quantity_orders", data_dir=data_dir) == [(9, 2, 8, 2, 4)]


@pytest.mark.parametrize(
    ("name", "columns", "mean", "differences"),
    [
        (
            "gap_to_department_mean",
            "dep_a salary_different",
            "10.03",
            ["0.03", "-0.02", None],
        ),
        (
            "deviation_from_department_mean",
            "dep_avg diff",
            "10.02",
            ["-0.02", "0.02", None],
        ),
    ],
)
def test_half_cent_rounding_differs_by_job(result, name, columns, mean, differences):
    expected = [
        (i, Decimal(mean), diff and Decimal(diff)) for i, diff in enumerate(differences)
    ]
    assert result(name, f"emp_id {columns}") == expected


def test_lowercasing_is_locale_independent(spark, result, tmp_path):
    data_dir = write_tables(
        tmp_path, customers=[(1, "IRÈNE")], products=[(1, "", "", "₹SIX")]
    )
    locale_cls = spark._jvm.java.util.Locale
    original_locale = locale_cls.getDefault()
    locale_cls.setDefault(locale_cls.forLanguageTag("tr"))
    try:
        assert result("normalize_text", "name", data_dir) == [("irène",)]
        assert result("clean_numbers", "price", data_dir) == [(6,)]
    finally:
        locale_cls.setDefault(original_locale)


def test_matches_duplicates_when_same_name_customers_share_city_or_signup_date(
    result, tmp_path
):
    signups = [
        ("A", "2020-01-01"),
        ("B", "2021-02-02"),
        ("A", "2021-02-02"),
        ("A", "2021-02-02"),
    ]
    customers = [(n, "Ada Vole", *row) for n, row in enumerate(signups, 1)]
    data_dir = write_tables(
        tmp_path, customers=[*customers, (5, "Ada Vale", *signups[3])]
    )
    pairs = result("learned_customer_matching", "customer_id matched_id", data_dir)
    assert {(4, 3), (5, 3)} <= set(pairs)


def test_seeding_regenerates_primary_keys_and_remaps_foreign_keys(
    spark, result, tmp_path
):
    intake = [
        (4, "A@staff.example", 70),
        (6, "a@staff.example", 70),
        (8, "b@staff.example", 30),
    ]
    intake.append((9, "c@staff.example", 50))
    data_dir = write_tables(
        tmp_path / "in",
        departments=[(70, "Sales"), (30, "x" * 101), (50, "Archive")],
        employee_intake=[
            (key, 1, datetime(2024, 1, 1), [], 77, "Cy", email, None, 30, dep_id)
            for key, email, dep_id in intake
        ],
        customers=[(15,)],
        products=[(25,)],
        shop_orders=[(7, 15, 25), (8, 16, 25), (9, None, None)],
    )
    start_time = datetime.now()
    for _ in range(2):
        assert result(
            "seed_empty_database", data_dir=data_dir, out_dir=f"{tmp_path}/out"
        ) == [
            ("customers", 15, 15, None, None, None),
            ("departments", 30, None, None, None, None),
            ("departments", 50, 2, None, None, None),
            ("departments", 70, 3, None, None, None),
            ("employee_intake", 4, 1, 3, None, None),
            ("employee_intake", 6, None, None, None, None),
            ("employee_intake", 8, None, None, None, None),
            ("employee_intake", 9, 4, 2, None, None),
            ("products", 25, 1, None, None, None),
            ("shop_orders", 7, 1, None, 15, 1),
            ("shop_orders", 8, None, None, None, None),
            ("shop_orders", 9, 3, None, None, None),
        ]
    employees = result(
        "all_employees", "emp_id email dep_id join_date", f"{tmp_path}/out"
    )
    assert [row[:3] for row in employees] == [
        (1, "A@staff.example", 3),
        (4, "c@staff.example", 2),
    ]
    assert employees[0][3] >= start_time
    assert [row.rnk_tier for row in spark.table("employees_exp_rnk").collect()] == [
        "Bronze"
    ] * 2


def test_product_master_resolves_conflicts(spark, result, tmp_path, any_size):
    data_dir = write_tables(
        tmp_path / "in",
        products=[
            (1, " Oak-Box", "Garden", "10", None, "04-09-2021"),
            (2, "oak box", "Toys", "thirty", "4", "Sep 4 2021"),
            (3, "OAKBOX", "toys", None, "junk", None),
            (4, "Kite", "Toys", "1", "1", "05/06/2021"),
            (5, "kite", "Garden", "2", "1", "2021-01-01"),
            (6, "-", None, None, None, "24.09.2021"),
            (7, None, None, None, None, "03.04.2021"),
        ],
        shop_orders=[(1, 1, 1), (2, None, 3), (3, 1, 5), (4, 1, 99), (5, 1, None)],
    )
    assert result(
        "build_product_master", data_dir=data_dir, out_dir=f"{tmp_path}/out"
    ) == [
        (1, "oak-box", "toys", 20, 4, date(2021, 9, 4), 3, 2),
        (4, "kite", "toys", 1.5, 1, date(2021, 5, 6), 2, 1),
        (6, "-", None, None, None, date(2021, 9, 24), 1, 0),
        (7, None, None, None, None, date(2021, 4, 3), 1, 0),
    ]
    orders = sorted(spark.read.parquet(f"{tmp_path}/out/shop_orders").collect())
    assert [order.product_id for order in orders] == [1, 1, 4, 99, None]
    product_map = dict(spark.read.parquet(f"{tmp_path}/out/product_map").collect())
    assert product_map == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7}


def test_order_book_deduplicates_by_source_priority(spark, result, tmp_path, any_size):
    earlier_ts = datetime(2025, 1, 1)
    later_ts = datetime(2025, 1, 2)
    rejected = (22, later_ts, 1, 1, 1, -1)
    data_dir = write_tables(
        tmp_path / "in",
        customers=[(1, "Ada", None, "3rd of May 2019")],
        products=[(1, "Kite")],
        shop_orders=[(1, 1, 1, 1, JAN), (2, 1, 1, 9, JAN), (3, None, 1, 1, JAN)],
        order_feed=[
            (20, later_ts, 2, 1, 1, 2),
            (21, earlier_ts, 2, 1, 1, 5),
            rejected,
            rejected,
        ],
        order_sheets=[
            (30, "3", "1", "1", "1", "24.09.2023"),
            (31, "4", "x", "1", "1"),
            (32, "4.0", "1", "1", None, "01.02.2024", "Bo"),
            (33, "4", "1", "1", "8"),
        ],
    )
    columns = "order_id quantity order_date name signup_date source_table source_id"
    jan_ts = datetime(2024, 1, 1)
    feb_ts = datetime(2024, 2, 1)
    signup_ts = datetime(2019, 5, 3)
    assert result(
        "consolidate_order_book", columns, data_dir, out_dir=f"{tmp_path}/out"
    ) == [
        (1, 1, jan_ts, "ada", signup_ts, "shop_orders", 1),
        (2, 2, feb_ts, "ada", signup_ts, "order_feed", 20),
        (4, 1.5, feb_ts, "bo", signup_ts, "order_sheets", 32),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "source_id", "reason"
    )
    assert sorted(quarantine_df.collect()) == [
        (3, "incomplete"),
        (22, "refused"),
        (30, "superseded"),
        (31, "incomplete"),
        (33, "superseded"),
    ]


@pytest.mark.parametrize("name", ["build_product_master", "consolidate_order_book"])
def test_empty_input_returns_no_rows(result, empty_dir, name):
    assert result(name, data_dir=empty_dir) == []
