"""DuckDB SQL equivalents of the salary analyses."""

from tablewright.functions.values_sql import to_cents, rounded_mean, rounded_ratio
from tablewright.plans.staff_reports_sql import (
    DEPARTMENT_PAYROLL_SQL,
    DEPARTMENT_SALARY_STATS_SQL,
    STAFF,
    WITH_TENURE,
    build_above_mean_query,
    build_ranking_query,
)

EMPLOYEE_FRAME_SQL = f"""
SELECT e.* EXCLUDE (experience, rnk_tier), dep_name, dep_location, experience, rnk_tier
FROM {WITH_TENURE} e JOIN departments USING (dep_id)"""


def _round_half_even(value: str) -> str:
    microcents = f"(({value})::DECIMAL(28, 8) * 100000000)::HUGEINT"
    return f"{rounded_ratio(microcents, '1000000', halves_to_even=True)}::DOUBLE"


DESCRIBE_EMPLOYEES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(v) AS value_count, {_round_half_even("avg(v)")} AS mean,
               {_round_half_even("NULL" if name == "join_date" else "stddev_samp(v)")} AS std,
               {_round_half_even("min(v)")} AS min_value, {_round_half_even("quantile_cont(v, 0.25)")} AS q1,
               {_round_half_even("quantile_cont(v, 0.5)")} AS median,
               {_round_half_even("quantile_cont(v, 0.75)")} AS q3, {_round_half_even("max(v)")} AS max_value
        FROM (SELECT {"epoch(join_date)" if name == "join_date" else name}::DECIMAL(28, 8) AS v
              FROM ({EMPLOYEE_FRAME_SQL}))"""
    for name in ("emp_id", "age", "dep_id", "salary", "join_date", "experience")
)

HEADCOUNT_BY_DEPARTMENT_NAME_SQL = f"""
SELECT dep_name, count(*) AS emp_count FROM {STAFF} GROUP BY dep_name"""

COMPANY_TOP_EARNERS_SQL = f"""
SELECT emp_id, name, salary, rnk FROM {build_ranking_query(STAFF)} WHERE rnk <= 10 AND salary IS NOT NULL"""

TOP_EARNERS_BY_DEPARTMENT_NAME_SQL = f"""
SELECT emp_id, name, dep_name, salary, rnk AS group_rnk FROM {build_ranking_query(STAFF, "dep_name")}
WHERE rnk <= 3 AND salary IS NOT NULL"""

_SCALED_DEVIATION = f"({to_cents('salary')} * count(salary) OVER peers - sum({to_cents('salary')}) OVER peers)"

DEVIATION_FROM_DEPARTMENT_MEAN_SQL = f"""
SELECT emp_id, name, dep_name, salary, {rounded_mean("salary", "OVER peers", True)} AS dep_avg,
       {rounded_ratio(_SCALED_DEVIATION, "count(salary) OVER peers", True)}::DECIMAL(11, 2) AS diff
FROM {STAFF} WINDOW peers AS (PARTITION BY dep_name)"""

_ANALYSES = {
    "describe_employees": DESCRIBE_EMPLOYEES_SQL,
    "department_salary_stats": DEPARTMENT_SALARY_STATS_SQL,
    "headcount_by_department_name": HEADCOUNT_BY_DEPARTMENT_NAME_SQL,
    "company_top_earners": COMPANY_TOP_EARNERS_SQL,
    "top_earners_by_department_name": TOP_EARNERS_BY_DEPARTMENT_NAME_SQL,
    "above_company_mean": build_above_mean_query(STAFF),
    "deviation_from_department_mean": DEVIATION_FROM_DEPARTMENT_MEAN_SQL,
    "department_payroll": DEPARTMENT_PAYROLL_SQL,
}

SALARY_ANALYTICS_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT {number} AS analysis_no, '{name}' AS analysis, count(*) AS row_count FROM ({query})"
    for number, (name, query) in enumerate(_ANALYSES.items(), start=1)
)
