"""Staff tables, views and aggregates shared by the staff reports and salary analytics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from tablewright.functions.money import RoundingMode
from tablewright.functions.tenure import completed_years, tenure_tier
from tablewright.operators.joins import join_lookup
from tablewright.operators.means import filter_above_mean, amount_totals, with_mean
from tablewright.sources.catalog import DEPARTMENTS, EMPLOYEES
from tablewright.sources.files import read_table

# Accounting close date. The Python API uses it as the default as-of date so that reports are
# reproducible. The CLI defaults to the current time.
CLOSING_DATE = datetime(2025, 1, 1)

# Temp view names that expose tenure data to SQL queries.
STAFF_TENURE_VIEW = "employees_with_tenure"
TENURE_VIEW = "employees_exp_rnk"


def with_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Inner join employees to departments, dropping employees with no matching department."""
    return join_lookup(employees, departments, "dep_id", "inner", row_id="emp_id")


def read_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read employees from ``data_dir`` and join them to their departments."""
    employees = read_table(spark, data_dir, EMPLOYEES)
    return with_departments(employees, read_table(spark, data_dir, DEPARTMENTS))


def with_tenure(employees: DataFrame, as_of: datetime | None) -> DataFrame:
    """Add completed years of service as ``experience`` and the tenure tier as ``rnk_tier``."""
    with_experience = employees.withColumn(
        "experience", completed_years("join_date", as_of)
    )
    return with_experience.withColumn("rnk_tier", tenure_tier("experience"))


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temp view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def define_tenure_views(employees: DataFrame, as_of: datetime | None) -> None:
    """Create both tenure views. If ``as_of`` is None, tenure is computed as of the query date.

    The narrow view is a projection of the wide one, so salaries per tier need no self-join.
    """
    wide_view = define_view(with_tenure(employees, as_of), STAFF_TENURE_VIEW)
    define_view(
        wide_view.select("emp_id", "name", "experience", "rnk_tier"), TENURE_VIEW
    )


def salary_totals(staff: DataFrame) -> DataFrame:
    """Aggregate salaries per department name using :func:`amount_totals`."""
    return amount_totals(staff, "salary", ["dep_name"])


def salary_range_and_mean(
    totals: DataFrame, rounding: RoundingMode = RoundingMode.HALF_AWAY_FROM_ZERO
) -> DataFrame:
    """Return the max, min and mean salary from the output of :func:`salary_totals`."""
    statistics = with_mean(totals, "salary", rounding)
    return statistics.select("dep_name", "max_salary", "min_salary", "avg_salary")


def payroll(totals: DataFrame) -> DataFrame:
    """Return the total salaries from :func:`salary_totals` in descending order."""
    sums = totals.select("dep_name", "total_salary")
    return sums.orderBy(desc_nulls_last("total_salary"), "dep_name")


def filter_above_mean_salary(
    staff: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Return employees whose salary exceeds the overall mean of ``staff``."""
    return filter_above_mean(staff, "salary", totals).select("emp_id", "name", "salary")
