"""Dry-run constraint checks that report violations in incoming and stored rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import named
from tablewright.operators.constraints import (
    ConstraintType,
    find_case_conflicts,
    find_orphans,
    find_oversized_values,
    find_duplicate_values,
    violations,
)
from tablewright.operators.reshape import union_with_labels, union_all
from tablewright.session import concurrently
from tablewright.sources.catalog import EMPLOYEE_INTAKE, EMPLOYEES, ORDER_FEED, ORDERS
from tablewright.sources.definitions import Table
from tablewright.sources.files import read_table

# Maps each raw source to the target table whose constraints its rows must satisfy.
_TARGET_TABLES = {EMPLOYEE_INTAKE: EMPLOYEES, ORDER_FEED: ORDERS}


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report NOT NULL violations in incoming employee rows, by row and column."""
    intake = read_table(spark, data_dir, EMPLOYEE_INTAKE)
    invalid_df = violations(
        intake, EMPLOYEES, [ConstraintType.REQUIRED], ["intake_id", "batch_id"]
    )
    return invalid_df.select("intake_id", "column_name", "batch_id")


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report range and allowed-value violations in incoming employee rows and order messages."""

    def find_violations(source: Table) -> DataFrame:
        df = read_table(spark, data_dir, source)
        row_id = named(source.key).alias("row_id")
        return violations(
            df,
            _TARGET_TABLES[source],
            [ConstraintType.RANGE, ConstraintType.ALLOWED],
            [row_id],
        )

    violations_by_table = {
        source.name: find_violations(source) for source in _TARGET_TABLES
    }
    return union_with_labels(violations_by_table, "table_name").distinct()


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming employee values that exceed their column's length or precision."""
    return find_oversized_values(
        read_table(spark, data_dir, EMPLOYEE_INTAKE), EMPLOYEES, ["intake_id"]
    )


def check_unique(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Report incoming employee rows that share an ID or email with another incoming or stored row.

    Emails are compared exactly unless a Spark collation such as UNICODE_CI_AI is given.
    """
    intake, existing = (
        read_table(spark, data_dir, t) for t in (EMPLOYEE_INTAKE, EMPLOYEES)
    )
    duplicates = {
        "emp_id": find_duplicate_values(intake, "emp_id", "intake_id", existing),
        "email": find_duplicate_values(
            intake, "email", "intake_id", existing, collation
        ),
    }
    return union_with_labels(duplicates, "column_name").selectExpr(
        "intake_id",
        "column_name",
        "stored_rows",
        "offered_rows AS intake_rows",
        "first_arrival AS first_intake_id",
    )


def check_email_case_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report emails that differ only in case and would collide in a case-insensitive database."""
    intake, existing = (
        read_table(spark, data_dir, t) for t in (EMPLOYEE_INTAKE, EMPLOYEES)
    )
    conflicts = find_case_conflicts(intake, existing, "email")
    return conflicts.withColumnsRenamed(
        {"folded": "email_key", "offered_rows": "intake_rows"}
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored and incoming rows that reference a missing department, customer or product."""

    def read_foreign_keys(child: Table, column: str) -> DataFrame:
        return read_table(spark, data_dir, child).selectExpr(
            f"'{child.name}' AS table_name",
            f"{child.key} AS row_id",
            f"'{column}' AS column_name",
            f"{column} AS missing_key",
        )

    def find_missing_keys(
        children: Sequence[Table], column: str, parent: Table
    ) -> DataFrame:
        foreign_keys = union_all(read_foreign_keys(child, column) for child in children)
        return find_orphans(
            foreign_keys, "missing_key", read_table(spark, data_dir, parent), parent.key
        )

    checks = [
        partial(find_missing_keys, [target, source], column, parent)
        for source, target in _TARGET_TABLES.items()
        for column, parent in target.parents.items()
    ]
    # Messages can be redelivered. Deduplicate last, when few rows are left.
    return union_all(concurrently(spark, checks)).distinct()
