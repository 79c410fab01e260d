"""Test behavior not covered by the SQL comparisons: row order, views, parameters and saved output.

All employee records here are synthetic.
"""

from datetime import datetime
from decimal import Decimal

import pytest

from tablewright.jobs import JOBS
from tablewright.plans import salary_analytics, staff_reports
from tablewright.sources.catalog import DEPARTMENTS, EMPLOYEES
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.tables import write_table, write_tables


@pytest.fixture(scope="module")
def small_company(tmp_path_factory):
    """Write a small staff dataset with edge cases.

    It includes a mean salary on a half-cent rounding tie, a department with only null salaries
    and an employee with no matching department.
    """
    salaries = [
        (1, Decimal("10.00")),
        (1, Decimal("10.05")),
        (2, None),
        (2, None),
        (9, Decimal(500)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("company"),
        departments=[(1, "Sales"), (2, "Archive"), (3, "Nobody")],
        employees=[
            (
                key,
                "Ada",
                f"{key}@staff.example",
                None,
                30,
                *dep_and_salary,
                datetime(2020, 6, 1),
            )
            for key, dep_and_salary in enumerate(salaries)
        ],
    )


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (staff_reports.department_payroll, lambda r: (r[1] is None, -(r[1] or 0))),
        (staff_reports.above_department_mean_by_id, lambda r: -r.avg_salary),
        (salary_analytics.company_top_earners, lambda r: r.rnk),
        (
            salary_analytics.top_earners_by_department_name,
            lambda r: (r.dep_name, r.group_rnk),
        ),
    ],
)
def test_report_rows_are_sorted(spark, sample_dir, report, order):
    sort_keys = [order(row) for row in report(spark, sample_dir).collect()]
    assert len(set(sort_keys)) > 1
    assert sort_keys == sorted(sort_keys)


def test_null_salaries_appear_in_department_leaders_but_not_top_earners(
    spark, small_company
):
    leaders_df = staff_reports.department_leaders(spark, small_company)
    top_earners_df = salary_analytics.top_earners_by_department_name(
        spark, small_company, n=1
    )
    assert {row.emp_id for row in leaders_df.collect()} == {1, 2, 3}
    assert {row.emp_id for row in top_earners_df.collect()} == {1}


def test_analytics_run_saves_selected_analyses(spark, small_company, tmp_path):
    def read_output(name, *columns):
        return dict(spark.read.parquet(str(tmp_path / name)).select(*columns).collect())

    choices = ["2", " Total Salary ", "above_company_mean", "8"]
    counts_df = salary_analytics.salary_analytics_run(
        spark, small_company, str(tmp_path), choices
    )
    assert {row.analysis_no: row.row_count for row in counts_df.collect()} == {
        2: 2,
        6: 1,
        8: 2,
    }
    assert len(list(tmp_path.iterdir())) == 3
    assert read_output("department_salary_stats", "dep_name", "avg_salary")[
        "Sales"
    ] == Decimal("10.02")
    assert read_output("department_payroll", "dep_name", "total_salary")["Archive"] == 0
    assert read_output("above_company_mean", "emp_id", "salary") == {
        1: Decimal("10.05")
    }


@pytest.mark.parametrize("choice", ["0", "9", "bonus"])
def test_unknown_analysis_raises_before_writing_output(
    spark, small_company, tmp_path, choice
):
    with pytest.raises(ValueError, match="Unknown analysis"):
        salary_analytics.salary_analytics_run(
            spark, small_company, str(tmp_path), ["1", choice]
        )
    assert not list(tmp_path.iterdir())


def test_custom_sql_reads_tables_and_views(spark, small_company):
    query = """
        WITH paid AS (SELECT emp_id FROM Salary_Ranking WHERE rnk = 1 AND salary IS NOT NULL)
        SELECT e.emp_id, experience, rnk_tier
        FROM employees e JOIN paid USING (emp_id)
        LEFT JOIN employees_exp_rnk USING (emp_id, name)"""
    result_df = staff_reports.run_sql(
        spark, small_company, query, as_of=datetime(2026, 6, 1)
    )
    assert [tuple(row) for row in result_df.collect()] == [(1, 6, "Gold")]


def test_custom_sql_supports_database_table_names_and_date_functions(
    spark, small_company
):
    query = """
        SELECT min(TIMESTAMPDIFF(YEAR, join_date, CURDATE())), (SELECT count(*) FROM orders)
        FROM employees"""
    tenure_years, order_count = staff_reports.run_sql(
        spark, small_company, query
    ).first()
    assert tenure_years >= 4
    assert order_count == 0


def test_ranking_view_includes_new_rows_after_refresh(spark, tmp_path, any_size):
    def append_employee(salary):
        row = (salary, "Ada", f"{salary}@staff.example", None, 30, 1, Decimal(salary))
        write_table(
            tmp_path / "employees.parquet" / f"{salary}.parquet", EMPLOYEES, [row]
        )

    def read_ranks():
        return dict(spark.sql("SELECT emp_id, rnk FROM salary_ranking").collect())

    write_table(tmp_path / "departments.parquet", DEPARTMENTS, [(1, "Sales")])
    append_employee(100)
    append_employee(50)
    staff_reports.department_salary_ranking(spark, str(tmp_path))
    assert read_ranks() == {100: 1, 50: 2}
    append_employee(200)
    spark.catalog.refreshTable("salary_ranking")
    assert read_ranks() == {200: 1, 100: 2, 50: 3}


def test_all_saved_reports_match_reference_sql(spark, awkward_dir, tmp_path):
    reports = staff_reports.sql_report_run(spark, awkward_dir, str(tmp_path)).collect()
    assert len(reports) == 16
    for name, _ in reports:
        saved_df = spark.read.parquet(str(tmp_path / name))
        assert_matches_sql(saved_df, get_reference_sql(JOBS[name]), awkward_dir)
