"""DuckDB SQL queries for the staff reports."""

from tablewright.functions.values_sql import to_cents, rounded_mean

STAFF = "(SELECT e.*, dep_name, dep_location FROM employees e JOIN departments USING (dep_id))"

# Tenure is measured as of 1 January, so the join year counts only if join_date is its exact start.
WITH_TENURE = """(
    SELECT *,
           (CASE WHEN year(join_date) >= 2025 OR join_date = date_trunc('year', join_date)
                 THEN 2025 ELSE 2024 END - year(join_date))::INT AS experience,
           CASE WHEN experience < 3 THEN 'Bronze' WHEN experience < 6 THEN 'Silver'
                ELSE 'Gold' END AS rnk_tier
    FROM employees)"""


def build_ranking_query(source: str, partition_by: str = "") -> str:
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    rank_expr = (
        f"dense_rank() OVER ({partition_clause} ORDER BY salary DESC NULLS LAST)"
    )
    return f"(SELECT *, {rank_expr} AS rnk FROM {source})"


def build_above_mean_query(source: str) -> str:
    return f"""
    SELECT emp_id, name, salary FROM {source}
    QUALIFY {to_cents("salary")} * count(salary) OVER () > sum({to_cents("salary")}) OVER ()"""


ALL_EMPLOYEES_SQL = "SELECT * FROM employees"

COMPANY_SALARY_STATS_SQL = f"""
SELECT count(*) AS emp_count, max(salary) AS max_salary, min(salary) AS min_salary,
       {rounded_mean("salary")} AS avg_salary
FROM employees"""

DEPARTMENT_HEADCOUNT_SQL = f"""
SELECT dep_id, dep_name, count(*) AS emp_count FROM {STAFF} GROUP BY ALL"""

DEPARTMENT_SALARY_STATS_SQL = f"""
SELECT dep_name, max(salary) AS max_salary, min(salary) AS min_salary,
       {rounded_mean("salary")} AS avg_salary
FROM {STAFF} GROUP BY dep_name"""

DEPARTMENT_PAYROLL_SQL = f"""
SELECT dep_name, sum(salary)::DECIMAL(20, 2) AS total_salary FROM {STAFF} GROUP BY dep_name"""

TENURE_TIERS_SQL = f"SELECT emp_id, name, experience, rnk_tier FROM {WITH_TENURE}"

GOLD_TIER_EMPLOYEES_SQL = f"""
{TENURE_TIERS_SQL} WHERE join_date IS NULL OR join_date <= TIMESTAMP '2019-01-01'"""

TIER_MEAN_SALARY_SQL = f"""
SELECT rnk_tier, {rounded_mean("salary")} AS avg_salary FROM {WITH_TENURE} GROUP BY rnk_tier"""

COMPANY_SALARY_RANKING_SQL = (
    f"SELECT emp_id, name, salary, rnk FROM {build_ranking_query('employees')}"
)

DEPARTMENT_SALARY_RANKING_SQL = f"""
SELECT emp_id, name, dep_name, salary, rnk FROM {build_ranking_query(STAFF, "dep_name")}"""

DEPARTMENT_LEADERS_SQL = f"{DEPARTMENT_SALARY_RANKING_SQL} WHERE rnk = 1"

DEPARTMENT_TOP_THREE_SQL = f"""
SELECT emp_id, name, dep_name, salary, rnk FROM {build_ranking_query(STAFF, "dep_id")} WHERE rnk <= 3"""

ABOVE_COMPANY_MEAN_SQL = build_above_mean_query("employees")

ABOVE_DEPARTMENT_MEAN_BY_ID_SQL = f"""
SELECT emp_id, name, dep_name, salary,
       {rounded_mean("salary", "OVER (PARTITION BY dep_id)")} AS avg_salary
FROM {STAFF} QUALIFY salary > avg_salary"""

ABOVE_DEPARTMENT_MEAN_BY_NAME_SQL = f"""
SELECT emp_id, name, dep_name, salary,
       {rounded_mean("salary", "OVER (PARTITION BY dep_name)")} AS dep_avg
FROM {STAFF} QUALIFY salary > dep_avg"""

GAP_TO_DEPARTMENT_MEAN_SQL = f"""
SELECT emp_id, name, dep_name, salary,
       {rounded_mean("salary", "OVER (PARTITION BY dep_name)")} AS dep_a,
       dep_a - salary AS salary_different
FROM {STAFF}"""

_REPORTS = {
    "department_leaders": DEPARTMENT_LEADERS_SQL,
    "above_department_mean_by_id": ABOVE_DEPARTMENT_MEAN_BY_ID_SQL,
    "tenure_tiers": TENURE_TIERS_SQL,
    "gold_tier_employees": GOLD_TIER_EMPLOYEES_SQL,
    "company_salary_stats": COMPANY_SALARY_STATS_SQL,
    "department_headcount": DEPARTMENT_HEADCOUNT_SQL,
    "department_salary_stats": DEPARTMENT_SALARY_STATS_SQL,
    "company_salary_ranking": COMPANY_SALARY_RANKING_SQL,
    "department_salary_ranking": DEPARTMENT_SALARY_RANKING_SQL,
    "above_company_mean": ABOVE_COMPANY_MEAN_SQL,
    "above_department_mean_by_name": ABOVE_DEPARTMENT_MEAN_BY_NAME_SQL,
    "gap_to_department_mean": GAP_TO_DEPARTMENT_MEAN_SQL,
    "department_top_three": DEPARTMENT_TOP_THREE_SQL,
    "department_payroll": DEPARTMENT_PAYROLL_SQL,
    "tier_mean_salary": TIER_MEAN_SALARY_SQL,
    "all_employees": ALL_EMPLOYEES_SQL,
}

SQL_REPORT_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in _REPORTS.items()
)
