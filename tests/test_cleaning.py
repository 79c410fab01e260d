"""Tests for the cleaning pipeline. All people and corrupt values are synthetic."""

from datetime import date, datetime

import pytest

from tablewright.operators.cleaning import CleaningRun
from tablewright.operators.imputation import FillValue, plan_fills
from tablewright.operators.roles import CleaningOptions, ColumnRole, normalize_headers
from tablewright.plans import order_cleaning, order_cleaning_sql, sheets
from tablewright.sources.catalog import CUSTOMERS, ORDER_SHEETS, ORDERS, PRODUCTS
from tablewright.sources.files import read_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import write_tables

SHEET_SCHEMA = "` Order_ID ` string, `Unit.Note` string, Price string, coupon string, remarks string"
SHEET_ROWS = [
    ("1.0", " Big ", "2k", "null", None),
    ("1", "big", "three", None, None),
    ("2", None, None, None, None),
    ("x3", "SMALL", " 5K ", None, None),
    ("", "", "", "", None),
    (None, None, None, None, None),
]


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cleans_flat_table_end_to_end(frame):
    report = CleaningRun(frame(SHEET_ROWS, SHEET_SCHEMA)).report(fill=True)
    assert report["clean_data"].columns == ["order_id", "unit.note", "price", "coupon"]
    assert collect_sorted_rows(report["clean_data"]) == [
        (1, "big", 2000, "missing"),
        (1, "big", 3, "missing"),
        (2, "missing", 1001.5, "missing"),
    ]
    assert collect_sorted_rows(report["incomplete"]) == [
        (None, "small", "5k", None),
        (None,) * 4,
    ]
    assert dict(report["summary"].collect()) == {
        "total_rows": 6,
        "total_columns": 5,
        "clean_rows": 3,
        "clean_columns": 4,
        "incomplete_rows": 2,
    }
    assert [row.missing_count for row in report["missing_report"].collect()] == [
        3,
        1,
        1,
        0,
    ]
    assert collect_sorted_rows(report["fill_log"]) == [
        ("coupon", "missing", 3),
        ("price", "median", 1),
        ("unit.note", "missing", 1),
    ]


def test_applies_role_overrides_and_parsing_options(frame):
    df = frame(
        [("Acme", "04-09-2021", "-5")], "provider string, seen string, price string"
    )
    assert CleaningRun(df).clean().count() == 0
    roles = {"provider": ColumnRole.TEXT, "seen": ColumnRole.DATE}
    options = CleaningOptions(roles, day_first=True, strict_numbers=True)
    cleaned = CleaningRun(df, options=options).clean()
    assert collect_sorted_rows(cleaned) == [("acme", datetime(2021, 9, 4), -5)]


def test_nan_counts_as_missing(frame):
    nan = float("nan")
    rows = [(1.0, 4.0), (2.0, nan), (nan, 9.0), (nan, nan)]
    run = CleaningRun(frame(rows, "id double, price double"))
    assert collect_sorted_rows(run.filled()) == [(1, 4), (2, 4)]
    assert collect_sorted_rows(run.incomplete()) == [(None, 9)]


def test_rejects_headers_that_collide_after_normalization(frame):
    with pytest.raises(ValueError, match="name"):
        normalize_headers(frame([("a", "b")], "name string, ` NAME` string"))


def test_header_report(frame):
    assert collect_sorted_rows(
        sheets.header_report(frame(SHEET_ROWS, SHEET_SCHEMA)).filter("ordinal <= 3")
    ) == [
        ("order_id", 1, " Order_ID ", "id", 5),
        ("price", 3, "Price", "number", 4),
        ("unit.note", 2, "Unit.Note", "text", 4),
    ]


def test_rejects_lookup_that_could_change_quarantined_rows(frame):
    lookup = frame([(1, None)], "shop_id long, owner_id long")
    with pytest.raises(ValueError, match="Join the lookup"):
        CleaningRun(frame([1], "shop_id long"), {"shop_id": lookup})


def test_cleaning_with_lookups_matches_prejoined_input(spark, awkward_dir):
    orders, customers, products = (
        read_table(spark, awkward_dir, table) for table in (ORDERS, CUSTOMERS, PRODUCTS)
    )
    joined = orders.join(customers, "customer_id", "left").join(
        products, "product_id", "left"
    )
    expected = CleaningRun(joined).report(fill=True)
    for name, actual in (
        order_cleaning.build_order_cleaning_run(spark, awkward_dir)
        .report(fill=True)
        .items()
    ):
        assert_same_rows(actual, expected[name].select(actual.columns))


@pytest.mark.parametrize(
    ("distinct", "expected"),
    [(19, FillValue("missing", "missing")), (20, FillValue("mode", "ｚ"))],
)
def test_text_mode_imputation_requires_twenty_distinct_values(
    frame, distinct, expected
):
    tied_values = ["ｚ", "😀"] * 2
    words = frame(
        [*map(str, range(distinct - 2)), *tied_values, None, None, None], "word string"
    )
    assert plan_fills(words, {"word": ColumnRole.TEXT}) == {"word": expected}


def test_drops_columns_that_are_all_null_after_join(spark, tmp_path):
    """No order references a customer, and the only product with a category has no orders."""
    data_dir = write_tables(
        tmp_path / "in",
        shop_orders=[
            (1, None, 1, 2, date(2024, 1, 1)),
            (2, None, 1),
            (3, None, None, 1),
        ],
        customers=[(1, "Ada Vole", "Orvaport", "2020-01-01")],
        products=[(1, "null", None, "n/a", "3"), (2, "Box", "Toys")],
    )
    result = order_cleaning.clean_orders_report(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(result, order_cleaning_sql.CLEAN_ORDERS_REPORT_SQL, data_dir)
    written = spark.read.parquet(str(tmp_path / "out" / "clean_data"))
    assert written.count() == 2
    dropped_columns = {
        "customer_id",
        "name",
        "city",
        "signup_date",
        "category",
        "added_date",
    }
    assert set(result.columns) - set(written.columns) == dropped_columns


def test_keeps_lookup_column_populated_only_for_last_order(spark, tmp_path):
    orders = [(key, 1) for key in range(3000)] + [(3000, 2)]
    data_dir = write_tables(
        tmp_path, shop_orders=orders, customers=[(1,), (2, "Ada Vole")]
    )
    dropped_columns = order_cleaning.build_order_cleaning_run(spark, data_dir).dropped
    assert "city" in dropped_columns
    assert "name" not in dropped_columns


def test_saved_report_is_complete_and_overwritten_on_rerun(spark, sample_dir, tmp_path):
    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    order_cleaning.clean_orders(spark, sample_dir, str(tmp_path))
    assert read_output("fill_log").columns == ["column_name", "method", "filled_values"]
    assert read_output("fill_log").isEmpty()
    order_cleaning.clean_orders_report(spark, sample_dir, str(tmp_path))
    for name, sql in {
        "clean_data": order_cleaning_sql.CLEAN_ORDERS_REPORT_SQL,
        "incomplete": order_cleaning_sql.INCOMPLETE_ORDERS_SQL,
        "summary": order_cleaning_sql.CLEANING_SUMMARY_SQL,
        "missing_report": order_cleaning_sql.MISSING_REPORT_SQL,
        "fill_log": order_cleaning_sql.FILL_LOG_SQL,
    }.items():
        assert_matches_sql(read_output(name), sql, sample_dir)


def test_every_sheet_line_is_clean_incomplete_or_empty(spark, awkward_dir, tmp_path):
    clean = sheets.clean_sheets(spark, awkward_dir, str(tmp_path))
    incomplete = spark.read.parquet(str(tmp_path / "incomplete"))
    input_lines = read_table(spark, awkward_dir, ORDER_SHEETS).dropna(
        "all", subset=sheets.DATA_COLUMNS
    )
    output_lines = clean.select("line_no").union(incomplete.select("line_no"))
    assert_same_rows(output_lines, input_lines.select("line_no"))
    assert dict(incomplete.dtypes)["price"] == "string"
    assert incomplete.columns[-1] == "coupon"
