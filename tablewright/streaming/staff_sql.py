"""DuckDB SQL queries for the final results of the staff streams."""

from tablewright.functions.values_sql import rounded_mean
from tablewright.plans.staff_reports_sql import STAFF, build_ranking_query

STREAM_DEPARTMENT_PAYROLL_SQL = f"""
SELECT dep_name, count(*) AS emp_count, sum(salary)::DECIMAL(20, 2) AS total_salary,
       min(salary) AS min_salary, max(salary) AS max_salary, {rounded_mean("salary")} AS avg_salary
FROM {STAFF} GROUP BY dep_name"""

STREAM_TOP_EARNERS_SQL = f"""
SELECT emp_id, dep_id, name, salary, rnk FROM {build_ranking_query("employees", "dep_id")}
WHERE rnk <= 3 AND salary IS NOT NULL"""
