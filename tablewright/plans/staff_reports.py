"""Standard staff reports: headcounts, salary rankings, comparisons to mean salary, and tenure.

Department names are not unique. Reports "per department name" group by ``dep_name``; the others
group by ``dep_id``. Means are rounded to the cent, half away from zero, and null salaries rank
last.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tablewright.operators.means import (
    filter_above_group_mean,
    compute_amount_statistics,
    with_group_mean,
)
from tablewright.operators.profiling import count_table_rows
from tablewright.operators.ranking import dense_rank, top_levels
from tablewright.plans.staff import (
    CLOSING_DATE,
    STAFF_TENURE_VIEW,
    TENURE_VIEW,
    define_tenure_views,
    define_view,
    filter_above_mean_salary,
    payroll,
    read_staff,
    salary_range_and_mean,
    salary_totals,
)
from tablewright.session import concurrently
from tablewright.sources.catalog import DATABASE, EMPLOYEES
from tablewright.sources.files import exists, read_table, save_all, table_path
from tablewright.sources.scratch import resolve_output_dir, temporary_staging

# Temp view name that exposes the salary ranking to SQL queries.
RANKING_VIEW = "salary_ranking"

_EMPLOYEE_COLUMNS = ("emp_id", "name", "dep_name", "salary")


def all_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full employees table."""
    return read_table(spark, data_dir, EMPLOYEES)


def company_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company's headcount and its max, min and mean salary."""
    statistics = compute_amount_statistics(all_employees(spark, data_dir), "salary")
    return statistics.selectExpr(
        "row_count AS emp_count", "max_salary", "min_salary", "avg_salary"
    )


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees per department, omitting departments with no employees."""
    staff = read_staff(spark, data_dir)
    return staff.groupBy("dep_id", "dep_name").agg(expr("count(*) AS emp_count"))


def department_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, min and mean salary per department name."""
    return salary_range_and_mean(salary_totals(read_staff(spark, data_dir)))


def department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total salary per department name, descending; null if all its salaries are null."""
    return payroll(salary_totals(read_staff(spark, data_dir)))


def tenure_tiers(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOSING_DATE
) -> DataFrame:
    """Create the tenure views and return each employee's completed years of service and tier."""
    define_tenure_views(all_employees(spark, data_dir), as_of)
    return spark.table(TENURE_VIEW)


def gold_tier_employees(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOSING_DATE
) -> DataFrame:
    """Return employees with at least six years of service or a null join date."""
    return tenure_tiers(spark, data_dir, as_of).filter("rnk_tier = 'Gold'")


def tier_mean_salary(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOSING_DATE
) -> DataFrame:
    """Return the mean salary per tenure tier."""
    define_tenure_views(all_employees(spark, data_dir), as_of)
    statistics = compute_amount_statistics(
        spark.table(STAFF_TENURE_VIEW), "salary", ["rnk_tier"]
    )
    return statistics.select("rnk_tier", "avg_salary")


def company_salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's company-wide dense rank by salary."""
    return dense_rank(
        all_employees(spark, data_dir).select("emp_id", "name", "salary"), "salary"
    )


def department_salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the view of dense salary ranks per department name."""
    staff = read_staff(spark, data_dir).select(*_EMPLOYEE_COLUMNS)
    return define_view(
        dense_rank(staff, "salary", ["dep_name"], live=True), RANKING_VIEW
    )


def department_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-paid employees per department name, including ties."""
    return top_levels(
        read_staff(spark, data_dir).select(*_EMPLOYEE_COLUMNS),
        "salary",
        1,
        ["dep_name"],
    )


def department_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with the top three distinct salaries in their department."""
    staff = read_staff(spark, data_dir).select(*_EMPLOYEE_COLUMNS, "dep_id")
    return top_levels(staff, "salary", 3, ["dep_id"]).drop("dep_id")


def above_company_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who earn more than the unrounded company mean."""
    return filter_above_mean_salary(all_employees(spark, data_dir))


def above_department_mean_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who earn more than their department's mean, highest mean first."""
    staff = read_staff(spark, data_dir).select(*_EMPLOYEE_COLUMNS, "dep_id")
    above_mean = filter_above_group_mean(
        staff, "salary", ["dep_id"], "avg_salary"
    ).drop("dep_id")
    # Break ties on emp_id so that the sort can split a large department across many tasks.
    return above_mean.orderBy(desc("avg_salary"), "emp_id")


def above_department_mean_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who earn more than the mean for their department name."""
    staff = read_staff(spark, data_dir).select(*_EMPLOYEE_COLUMNS)
    return filter_above_group_mean(staff, "salary", ["dep_name"], "dep_avg")


def gap_to_department_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how far each employee's salary falls below the mean for their department name."""
    staff = read_staff(spark, data_dir).select(*_EMPLOYEE_COLUMNS)
    staff_with_mean = with_group_mean(staff, "salary", ["dep_name"], "dep_a")
    return staff_with_mean.withColumn("salary_different", expr("dep_a - salary"))


@temporary_staging()
def sql_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = CLOSING_DATE,
) -> DataFrame:
    """Create the staff views, write each report to its own directory and return the row counts."""
    as_of_reports = (tenure_tiers, gold_tier_employees, tier_mean_salary)
    date_independent_reports = (
        company_salary_ranking,
        department_salary_ranking,
        department_leaders,
        department_top_three,
        above_company_mean,
        above_department_mean_by_id,
        above_department_mean_by_name,
        gap_to_department_mean,
        company_salary_stats,
        department_headcount,
        department_salary_stats,
        department_payroll,
        all_employees,
    )
    output_dir = resolve_output_dir(spark, out_dir, data_dir)
    builders = {
        report.__name__: partial(report, spark, data_dir)
        for report in date_independent_reports
    }
    builders |= {
        report.__name__: partial(report, spark, data_dir, as_of)
        for report in as_of_reports
    }
    reports = dict(zip(builders, concurrently(spark, builders.values())))
    return count_table_rows(save_all(reports, output_dir), "report")


def run_sql(
    spark: SparkSession, data_dir: str, statement: str, as_of: datetime = CLOSING_DATE
) -> DataFrame:
    """Run an ad hoc Spark SQL query against the tables in ``data_dir`` and the staff views."""
    existing_tables = [
        table for table in DATABASE if exists(spark, table_path(data_dir, table))
    ]
    for table in existing_tables:
        for name in {table.name, table.sql_name}:
            define_view(read_table(spark, data_dir, table), name)
    if {EMPLOYEES, *EMPLOYEES.parents.values()} <= set(existing_tables):
        define_tenure_views(all_employees(spark, data_dir), as_of)
        # Create the ranking view on demand because it triggers hot key detection on large tables.
        if RANKING_VIEW in statement.lower():
            department_salary_ranking(spark, data_dir)
    return spark.sql(statement)
