"""Streaming data quality reports for raw inputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tablewright.functions.columns import any_of
from tablewright.operators.constraints import (
    RowCheck,
    ConstraintType,
    flag_rows,
    row_checks,
)
from tablewright.operators.profiling import null_counts, with_missing_share
from tablewright.operators.reshape import union_all
from tablewright.operators.roles import normalize_text_columns
from tablewright.plans.sheets import DATA_COLUMNS
from tablewright.sources.catalog import (
    DEPARTMENTS,
    EMPLOYEE_INTAKE,
    EMPLOYEES,
    ORDER_SHEETS,
)
from tablewright.sources.files import read_table
from tablewright.sources.scratch import resolve_output_dir
from tablewright.streaming.batches import maintain_summary, read_stream


def stream_missing_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain missing value counts and percentages per sheet column in ``missing_report``."""

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("row_count", "missing_count"))
        return counts_df.groupBy("column_name").agg(*sum_exprs)

    sheet_stream = normalize_text_columns(
        read_stream(spark, data_dir, ORDER_SHEETS, files_per_batch)
    )
    output_root = resolve_output_dir(spark, out_dir, data_dir)
    count_nulls = partial(null_counts, columns=DATA_COLUMNS)
    return maintain_summary(
        sheet_stream,
        output_root,
        "missing_report",
        count_nulls,
        merge_counts,
        with_missing_share,
    )


def stream_intake_violations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily counts of employee intake rows that violate each rule in ``violations``.

    Uniqueness depends on other rows, so it is checked at load time instead.
    """
    checks = row_checks(EMPLOYEES)
    violation_conditions = {
        name: any_of(check.broken for check in checks if _rule_name(check) == name)
        for name in map(_rule_name, checks)
    }
    departments_df = read_table(spark, data_dir, DEPARTMENTS)

    def count_violations(batch_df: DataFrame) -> DataFrame:
        day_expr = expr("date(submitted_at) AS submitted_day")
        count_expr = expr("count(*) AS bad_rows")
        grouped_violations = flag_rows(
            batch_df, violation_conditions, "rule_name", [day_expr]
        ).groupBy("submitted_day", "rule_name")
        # Pre-aggregate so a large department doesn't become a hot key in the join.
        department_counts_df = (
            batch_df.filter("dep_id IS NOT NULL")
            .groupBy(day_expr, "dep_id")
            .agg(count_expr)
        )
        unmatched_df = department_counts_df.join(
            departments_df, "dep_id", "left_anti"
        ).drop("dep_id")
        return union_all(
            [
                grouped_violations.agg(count_expr),
                unmatched_df.withColumn("rule_name", lit("department")),
            ]
        )

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("submitted_day", "rule_name").agg(
            F.sum("bad_rows").alias("bad_rows")
        )

    intake_stream = read_stream(spark, data_dir, EMPLOYEE_INTAKE, files_per_batch)
    output_root = resolve_output_dir(spark, out_dir, data_dir)
    return maintain_summary(
        intake_stream, output_root, "violations", count_violations, merge_counts
    )


def _rule_name(check: RowCheck) -> str:
    """Label required and length checks, which span many columns, by type, and others by column."""
    return (
        check.rule.value
        if check.rule in (ConstraintType.REQUIRED, ConstraintType.LENGTH)
        else check.column
    )
