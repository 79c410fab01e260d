"""DuckDB SQL queries for the final results of the streaming data quality reports."""

from tablewright.functions.values_sql import tidy
from tablewright.plans.loading_sql import STAFF_RULES
from tablewright.plans.sheets import DATA_COLUMNS

STREAM_MISSING_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(v) AS missing_count,
               100 * missing_count / nullif(row_count, 0) AS missing_pct
        FROM (SELECT {tidy(column)} AS v FROM order_sheets)"""
    for column in DATA_COLUMNS
)

STREAM_INTAKE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT submitted_at::DATE AS submitted_day, '{name}' AS rule_name, count(*) AS bad_rows
        FROM employee_intake WHERE {condition} GROUP BY submitted_day"""
    for name, condition in STAFF_RULES.items()
)
