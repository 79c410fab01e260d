"""Eight salary analyses of the denormalized employee table, run individually or as a batch.

Unlike the staff reports, which use SQL semantics, these follow statistics software conventions:
rounding is half-even, null salaries are not ranked, and the sum of all-null salaries is 0.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit

from tablewright.functions.money import RoundingMode
from tablewright.operators.joins import join_lookup
from tablewright.operators.means import with_mean
from tablewright.operators.profiling import describe, count_table_rows
from tablewright.operators.ranking import top_levels
from tablewright.operators.sizing import stage_for_size_stats
from tablewright.operators.sketches import approx_quartiles
from tablewright.plans.staff import (
    CLOSING_DATE,
    filter_above_mean_salary,
    payroll,
    read_staff,
    salary_range_and_mean,
    salary_totals,
    with_tenure,
)
from tablewright.session import concurrently
from tablewright.sources.catalog import MONEY
from tablewright.sources.files import save_all
from tablewright.sources.scratch import resolve_output_dir, stage, temporary_staging

COMPANY_LEVELS = 10
DEPARTMENT_LEVELS = 3

_EXCLUDED_COLUMNS = ("email", "gender", "dep_location", "rnk_tier")

# Maps each analysis name to its aliases. Entry order determines the analysis number.
ANALYSES = {
    "describe_employees": ("salary", "summary", "salary summary"),
    "department_salary_stats": ("department salary stats",),
    "headcount_by_department_name": ("employee count per department",),
    "company_top_earners": ("top earners in company",),
    "top_earners_by_department_name": ("top earners per department",),
    "above_company_mean": ("company average", "salary vs company average"),
    "deviation_from_department_mean": (
        "salary vs department average",
        "department average",
    ),
    "department_payroll": ("total salary per department", "total salary"),
}


def employee_frame(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOSING_DATE
) -> DataFrame:
    """Return the denormalized employee table, including department and tenure columns."""
    return with_tenure(read_staff(spark, data_dir), as_of)


def describe_employees(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOSING_DATE
) -> DataFrame:
    """Return summary statistics, with exact quartiles, for numeric and temporal employee columns."""
    return describe(employee_frame(spark, data_dir, as_of))


def headcount_by_department_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees per department name, across locations."""
    return _headcount(salary_totals(read_staff(spark, data_dir)))


def company_top_earners(
    spark: SparkSession, data_dir: str, n: int = COMPANY_LEVELS
) -> DataFrame:
    """Return employees with the company's top n distinct salaries, highest first."""
    return _company_top_earners(read_staff(spark, data_dir), n)


def top_earners_by_department_name(
    spark: SparkSession, data_dir: str, n: int = DEPARTMENT_LEVELS
) -> DataFrame:
    """Return the top n earners by dense rank per department name, sorted by department and rank."""
    return _department_top_earners(read_staff(spark, data_dir), n)


def deviation_from_department_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's salary minus the mean for their department name."""
    staff = read_staff(spark, data_dir)
    return _salary_deviations(staff, stage_for_size_stats(salary_totals(staff)))


def approx_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quartiles per department name with a single-pass, fixed-memory sketch."""
    quartiles = approx_quartiles(read_staff(spark, data_dir), "salary", ["dep_name"])
    return quartiles.withColumnRenamed("value_count", "salary_count")


def salary_analytics_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    analyses: Sequence[str] = (),
    company_n: int = COMPANY_LEVELS,
    department_n: int = DEPARTMENT_LEVELS,
    as_of: datetime = CLOSING_DATE,
) -> DataFrame:
    """Write each selected analysis to its own directory and return the row counts.

    Analyses are selected by number, name or alias. All eight run by default.
    """
    selected = list(dict.fromkeys(map(find_analysis, analyses))) or list(ANALYSES)
    output_dir = resolve_output_dir(spark, out_dir, data_dir)
    with temporary_staging():
        staff = stage_for_size_stats(
            employee_frame(spark, data_dir, as_of).drop(*_EXCLUDED_COLUMNS)
        )
        totals = stage(salary_totals(staff))
        builders: dict[str, Callable[[], DataFrame]] = {
            "describe_employees": lambda: describe(staff),
            "department_salary_stats": lambda: salary_range_and_mean(
                totals, RoundingMode.HALF_TO_EVEN
            ),
            "headcount_by_department_name": lambda: _headcount(totals),
            "company_top_earners": lambda: _company_top_earners(staff, company_n),
            "top_earners_by_department_name": lambda: _department_top_earners(
                staff, department_n
            ),
            "above_company_mean": lambda: filter_above_mean_salary(staff, totals),
            "deviation_from_department_mean": lambda: _salary_deviations(staff, totals),
            "department_payroll": lambda: payroll(totals.fillna(0, "total_salary")),
        }
        results = concurrently(spark, [builders[name] for name in selected])
        saved = save_all(dict(zip(selected, results)), output_dir)
    analysis_number = array_position(lit(list(ANALYSES)), col("analysis")).cast("int")
    return count_table_rows(saved, "analysis").select(
        analysis_number.alias("analysis_no"), "*"
    )


def find_analysis(choice: str | int) -> str:
    """Resolve a number, name or alias to an analysis name. Raises ValueError if none matches."""
    normalized_choice = str(choice).strip().lower()
    for number, (name, aliases) in enumerate(ANALYSES.items(), start=1):
        if normalized_choice in (str(number), name, *aliases):
            return name
    raise ValueError(
        f"Unknown analysis {choice!r}; choose 1 to 8 or from {', '.join(ANALYSES)}"
    )


def _headcount(totals: DataFrame) -> DataFrame:
    return totals.selectExpr("dep_name", "row_count AS emp_count")


def _company_top_earners(staff: DataFrame, n: int) -> DataFrame:
    non_null_salaries = staff.select("emp_id", "name", "salary").filter(
        "salary IS NOT NULL"
    )
    return top_levels(non_null_salaries, "salary", n).orderBy("rnk", "emp_id")


def _department_top_earners(staff: DataFrame, n: int) -> DataFrame:
    non_null_salaries = staff.select("emp_id", "name", "dep_name", "salary").filter(
        "salary IS NOT NULL"
    )
    top_earners = top_levels(non_null_salaries, "salary", n, ["dep_name"], "group_rnk")
    return top_earners.orderBy("dep_name", "group_rnk", "emp_id")


def _salary_deviations(staff: DataFrame, totals: DataFrame) -> DataFrame:
    employees = staff.select("emp_id", "name", "dep_name", "salary")
    round_to_cents = RoundingMode.HALF_TO_EVEN.apply
    means = with_mean(totals, "salary", None).selectExpr(
        "dep_name", "avg_salary AS dep_avg"
    )
    return join_lookup(employees, means, "dep_name", null_safe=True).withColumns(
        {
            "dep_avg": round_to_cents(col("dep_avg")).cast(MONEY),
            "diff": round_to_cents(expr("salary - dep_avg")).cast("decimal(11,2)"),
        }
    )
