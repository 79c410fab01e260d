"""Tests for constraints, inserts, deletes and refreshes. All names and addresses are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tablewright.operators.changes import cascade_delete
from tablewright.operators.constraints import (
    find_constraint_violations,
    find_duplicate_values,
)
from tablewright.operators.inserts import generate_keys, with_defaults
from tablewright.plans import maintenance, maintenance_sql, order_cleaning
from tablewright.sources.catalog import DEPARTMENTS, EMPLOYEES, ID
from tablewright.sources.definitions import Field, Table
from tablewright.sources.files import read_table
from tests.comparison import assert_matches_sql
from tests.tables import write_tables

NOON = datetime(2025, 1, 1, 12)


def test_reports_all_constraint_violations(frame):
    schema = (
        "emp_id long, name string, email string, gender string, age int, dep_id long"
    )
    incoming_df = frame(
        [
            (1, None, "Ada", "a@staff.example", None, 70, 1, Decimal("-0.004")),
            (2, 5, None, "a@staff.example", "male", 17, 9, Decimal("99999999.995")),
            (3, None, "x" * 101, "A@staff.example", "Male", None, 1, Decimal("-0.005")),
        ],
        f"arrival long, {schema}, salary decimal(15,3)",
    )
    existing_df = frame([(5, "Bo", "b@staff.example", None, None, 1)], schema)
    parents = {DEPARTMENTS: frame([1], "dep_id long")}
    violations = find_constraint_violations(
        incoming_df, EMPLOYEES, "arrival", parents, existing_df
    )
    assert {row_id: " ".join(rules) for row_id, rules in violations.collect()} == {
        2: "age:range dep_id:parent email:unique emp_id:unique gender:allowed name:required "
        "salary:precision",
        3: "name:length salary:range",
    }


def test_collation_detects_duplicates_ignoring_case_and_accents(frame):
    incoming_df = frame(
        [(1, "rene"), (2, "RENÉ"), (3, "bo")], "arrival long, name string"
    )
    assert find_duplicate_values(incoming_df, "name", "arrival").isEmpty()
    duplicates_df = find_duplicate_values(
        incoming_df, "name", "arrival", collation="UNICODE_CI_AI"
    )
    assert sorted(row.arrival for row in duplicates_df.collect()) == [1, 2]


def test_generated_keys_start_at_one_regardless_of_partitioning(frame):
    incoming_df = frame(
        [(2**40, None), (-4, None), (70_000, None)], "arrival long, key long"
    )
    keyed_df = generate_keys(
        incoming_df.repartition(3), frame([], "key long"), "key", "arrival"
    )
    assert {row.arrival: row.key for row in keyed_df.collect()} == {
        -4: 1,
        70_000: 2,
        2**40: 3,
    }


def test_missing_columns_are_filled_with_default_or_null(frame):
    row = with_defaults(frame(["Ada"], "name string"), EMPLOYEES, NOON).first()
    assert (row.name, row.age, row.join_date) == ("Ada", None, NOON)


def test_deletes_cascade_through_multiple_levels(frame):
    region = Table("region", (Field("region_id", ID),))
    shop = Table("shop", (Field("shop_id", ID), Field("lies_in", ID, parent=region)))
    till = Table("till", (Field("till_id", ID), Field("shop_id", ID, parent=shop)))
    tables = {
        region: frame([1, 2], "region_id long"),
        shop: frame(
            [(10, 1), (20, 2), (30, None), (40, 99)], "shop_id long, lies_in long"
        ),
        till: frame([(100, 10), (200, 20), (300, None)], "till_id long, shop_id long"),
    }
    delete_keys_df = frame([1, 1, 99, None], "region_id long")
    first_result = cascade_delete(tables, delete_keys_df)
    for result in (first_result, cascade_delete(first_result, delete_keys_df)):
        remaining_ids = {row[0] for df in result.values() for row in df.collect()}
        assert remaining_ids == {2, 20, 30, 40, 200, 300}


@pytest.mark.parametrize(
    ("stored", "corrections", "clean", "incomplete"),
    [
        pytest.param(
            [(1, 1, 1), (2, None, 1), (3, 1, 1)],
            [(1, 1, None), (2, 1, 1), (4, 9, 9), (3, 1, None, -1)],
            {2, 3, 4},
            {1},
            id="orders change sides",
        ),
        pytest.param([(1, None, 1)], [(2, 1, 1)], {2}, {1}, id="first customer id"),
        pytest.param(
            [(1, 1, 1), (2, None, 1)],
            [(1, None, 1)],
            {1, 2},
            set(),
            id="last customer id",
        ),
    ],
)
def test_refreshes_saved_report(
    spark, tmp_path, stored, corrections, clean, incomplete
):
    data_dir = write_tables(
        tmp_path / "in",
        shop_orders=[(*order, 1, date(2024, 1, 1)) for order in stored],
        order_feed=[
            (feed_id, NOON, *order) for feed_id, order in enumerate(corrections)
        ],
        customers=[(1, "Ada Vole")],
        products=[(1, "Box", None, "2k")],
    )
    saved_dir = str(tmp_path / "saved")
    out_dir = str(tmp_path / "out")
    order_cleaning.clean_orders(spark, data_dir, saved_dir)
    clean_df = maintenance.refresh_clean_orders(spark, data_dir, out_dir, saved_dir)
    assert_matches_sql(clean_df, maintenance_sql.REFRESH_CLEAN_ORDERS_SQL, data_dir)
    incomplete_df = spark.read.parquet(f"{out_dir}/after/incomplete")
    assert {row.order_id for row in clean_df.collect()} == clean
    assert {row.order_id for row in incomplete_df.collect()} == incomplete
    with pytest.raises(ValueError, match="input"):
        maintenance.refresh_clean_orders(
            spark, data_dir, out_dir, saved_dir=f"{out_dir}/after"
        )
